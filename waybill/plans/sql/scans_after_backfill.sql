-- uses: routinely_built_scans
SELECT * FROM routinely_built_scans
UNION
SELECT * FROM utc_scan_events WHERE event_time >= TIMESTAMP '2026-07-01' AND event_time < TIMESTAMP '2026-08-01'
