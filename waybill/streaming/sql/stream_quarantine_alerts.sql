-- uses: utc_scan_events, utc_scan_quarantine
SELECT window_start, count(*) AS rows_landed, count(violation) AS rows_quarantined,
    rows_quarantined / rows_landed AS quarantine_rate, rows_quarantined * 100 > rows_landed AS is_alert
FROM (
    SELECT date_trunc('hour', landed_at) - to_hours(unnest(range(6))) AS window_start, violation
    FROM (SELECT landed_at, violation FROM utc_scan_quarantine UNION ALL SELECT landed_at, NULL FROM utc_scan_events)
)
GROUP BY window_start
