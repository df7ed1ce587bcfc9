-- uses: utc_scan_events, newest_landing
SELECT * FROM utc_scan_events
WHERE event_time::DATE BETWEEN DATE '2026-06-01' AND (SELECT run_day FROM newest_landing)
    AND landed_at::DATE - event_time::DATE <= 7
