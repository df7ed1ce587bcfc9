-- uses: modelled_scans, newest_landing
WITH daily AS (
    SELECT location_gln AS site, event_date AS day, count(*) AS n FROM modelled_scans GROUP BY ALL
), site_days AS (
    SELECT gln AS location_gln,
        unnest(range(TIMESTAMP '2026-06-29', (SELECT run_day::TIMESTAMP FROM newest_landing), INTERVAL 1 DAY))::DATE
            AS event_date
    FROM locations
), compared AS (
    SELECT location_gln, event_date, max(coalesce(n, 0)) FILTER (days_back = 0) AS scans,
        median(coalesce(n, 0)) FILTER (days_back > 0) AS expected_scans
    FROM (SELECT *, unnest([0, 7, 14, 21, 28]) AS days_back FROM site_days)
    LEFT JOIN daily ON site = location_gln AND day = event_date - days_back
    GROUP BY ALL
)
SELECT *,
    CASE WHEN abs(scans - expected_scans) <= 10 OR abs(scans - expected_scans) <= expected_scans / 2 THEN 'none'
         WHEN scans > expected_scans THEN 'surge' ELSE 'drop' END AS anomaly
FROM compared
