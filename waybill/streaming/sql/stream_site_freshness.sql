-- uses: utc_scan_events
SELECT gln AS location_gln, count(event_id) AS scans, max(record_time) AS newest_record_time,
    CASE WHEN max(record_time) >= (SELECT max(record_time) - INTERVAL 6 HOUR FROM utc_scan_events) THEN 'pass'
         WHEN max(record_time) >= (SELECT max(record_time) - INTERVAL 24 HOUR FROM utc_scan_events) THEN 'warn'
         ELSE 'error' END AS status
FROM locations
LEFT JOIN utc_scan_events AS s ON s.location_gln = gln
GROUP BY gln
