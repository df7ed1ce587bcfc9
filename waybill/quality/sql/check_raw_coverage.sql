-- uses: modelled_scans
WITH scenarios AS (
    SELECT 'current' AS scenario, count(*) AS landed_events, count(DISTINCT event_date) AS covered_days
    FROM modelled_scans
    UNION ALL
    SELECT 'after_expiry', count(*), count(DISTINCT event_date)
    FROM modelled_scans
    WHERE landed_at >= TIMESTAMP '2026-07-17'
), against_fact AS (
    SELECT *, (SELECT max(event_date) - DATE '2026-06-01' + 1 FROM modelled_scans) AS expected_days,
        (SELECT max(event_date) FROM modelled_scans) AS published_through
    FROM scenarios
)
SELECT *, landed_events > 0 AND covered_days = expected_days AS passed FROM against_fact
