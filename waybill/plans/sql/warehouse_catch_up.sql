-- uses: service_performance_daily
-- swaps: current_scans=ingest_scan_events, current_parcels=ingest_parcel_master
SELECT * FROM service_performance_daily
