-- uses: modelled_scans
SELECT location_gln, name AS location_name, count(*) AS scans,
    count(*) FILTER (hours < 0) AS negative_lags, count(*) FILTER (hours > 6) AS over_6_hours,
    quantile_cont(hours, 0.5) AS p50_lag_hours, quantile_cont(hours, 0.95) AS p95_lag_hours,
    quantile_cont(hours, 0.99) AS p99_lag_hours, max(hours) AS max_lag_hours
FROM (SELECT location_gln, lag_seconds / 3600 AS hours FROM modelled_scans)
LEFT JOIN locations ON gln = location_gln
GROUP BY ALL
