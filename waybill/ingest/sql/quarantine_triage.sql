-- uses: utc_scan_quarantine
SELECT q.landed_at::DATE AS landing_date, violation, count(*) AS records,
    count(*) FILTER (s.feed_offset > q.feed_offset) AS resolved,
    records - resolved AS unresolved,
    count(*) FILTER (q.event_id IS NULL OR q.event_id = '') AS without_event_id,
    min(q.feed_offset) AS first_offset
FROM utc_scan_quarantine AS q
LEFT JOIN scan_events AS s ON s.event_id = q.event_id
GROUP BY 1, 2
