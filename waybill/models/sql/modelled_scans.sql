-- uses: current_scans
SELECT *, event_time::DATE AS event_date,
    epoch(date_trunc('second', record_time) - date_trunc('second', event_time))::BIGINT AS lag_seconds
FROM current_scans
WHERE event_time >= TIMESTAMP '2026-06-01'
