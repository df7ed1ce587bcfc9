-- uses: scorecard_cells
-- swaps: current_scans=ingest_scan_events, current_parcels=ingest_parcel_master
-- swaps: current_locations=ingest_location_master
SELECT delivered_date, destination_gln, service_level, destination_location_name, parcels_delivered, parcels_on_time,
    parcels_first_attempt, parcels_with_exception, delivery_attempts, on_time_rate, avg_transit_hours
FROM scorecard_cells
WHERE (SELECT max(record_time) FROM current_scans) >= TIMESTAMP '2026-10-01' - INTERVAL 24 HOUR
