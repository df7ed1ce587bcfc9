-- uses: ingest_scan_events, utc_scan_events
WITH scans AS (
    SELECT change, stored.event_time::DATE AS old_day, merged.event_time::DATE AS new_day
    FROM ingest_scan_events AS merged
    LEFT JOIN utc_scan_events AS stored USING (event_id)
), touched AS (
    SELECT DISTINCT unnest([old_day, new_day]) AS event_date FROM scans WHERE change <> 'kept'
)
SELECT event_date,
    (SELECT count(*) FROM scans WHERE old_day = event_date) AS scans_before,
    (SELECT count(*) FROM scans WHERE new_day = event_date) AS scans_after,
    (SELECT count(*) FROM scans WHERE new_day = event_date AND old_day <> new_day) AS moved_in,
    (SELECT count(*) FROM scans WHERE old_day = event_date AND old_day <> new_day) AS moved_out
FROM touched
WHERE event_date >= DATE '2026-06-01'
