-- uses: ingest_scan_events, ingest_scan_quarantine, ingest_parcel_master, ingest_location_master
SELECT *, rows_before - rows_after AS rows_purged
FROM (
    SELECT 'scan_events' AS table_name,
        (SELECT count(*) FROM scan_events) + count(*) FILTER (change <> 'kept') AS rows_before, count(*) AS rows_after
    FROM ingest_scan_events
    UNION ALL
    SELECT 'scan_quarantine', (SELECT count(*) FROM scan_quarantine) + count(*) FILTER (from_this_load), count(*)
    FROM ingest_scan_quarantine
    UNION ALL
    SELECT 'parcels', (SELECT count(*) FROM parcels) + count(*) FILTER (restamped), count(*) FROM ingest_parcel_master
    UNION ALL
    SELECT 'locations', (SELECT count(*) FROM locations) + count(*) FILTER (restamped), count(*)
    FROM ingest_location_master
)
WHERE rows_before > 0
