-- uses: fct_parcel_journey, counted_scans, utc_scan_events, utc_parcels
-- swaps: current_scans=ingest_scan_events, current_parcels=ingest_parcel_master
-- swaps: current_locations=ingest_location_master
WITH archived_scans AS (
    SELECT parcel_id, count(*) AS archived
    FROM counted_scans
    WHERE change = 'kept' AND event_id IN (SELECT event_id FROM utc_scan_events WHERE landed_at < TIMESTAMP '2026-07-03')
    GROUP BY parcel_id
)
SELECT parcel_id, journey__sk, promised_delivery_ts, delivered_ts, hub_dwell_hours, scan_count, is_on_time,
    coalesce(archived, 0) AS archived_scans,
    NOT restamped AND parcel_id IN (SELECT parcel_id FROM utc_parcels WHERE landed_at < TIMESTAMP '2026-07-03') AS parcel_from_archive
FROM fct_parcel_journey
JOIN current_parcels USING (parcel_id)
LEFT JOIN archived_scans USING (parcel_id)
