-- uses: fct_parcel_journey, parcel_master_changes
-- swaps: current_scans=ingest_scan_events, current_parcels=ingest_parcel_master
WITH loaded AS (
    SELECT * FROM current_scans WHERE change <> 'kept'
), touched_parcels AS (
    SELECT parcel_id FROM loaded
    UNION SELECT parcel_id FROM scan_events SEMI JOIN loaded USING (event_id)
    UNION SELECT parcel_id FROM parcel_master_changes
)
SELECT journey__sk, parcel_id, service_level, weight_band, promised_delivery_ts, collected_ts, delivered_ts,
    last_scan_ts, total_transit_hours, delivery_attempts, scan_count, is_on_time,
    parcel_id IN (SELECT parcel_id FROM touched_parcels) AS touched
FROM fct_parcel_journey
