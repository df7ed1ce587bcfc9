-- uses: utc_scan_events
WITH checks AS (
    SELECT unnest(['2026-09-07 20:00', '2026-09-08 06:00', '2026-09-09 00:00']::TIMESTAMP[]) AS checked_at,
        (SELECT max(record_time) FROM utc_scan_events) AS newest_record_time
)
SELECT *, (epoch_us(checked_at) - epoch_us(newest_record_time)) / 3600e6 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 24 THEN 'error' WHEN age_hours > 6 THEN 'warn' ELSE 'pass' END AS status
FROM checks
