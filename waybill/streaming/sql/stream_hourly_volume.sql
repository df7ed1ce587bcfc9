-- uses: parsed_records
SELECT location_gln, date_trunc('hour', event_time) AS hour_start, count(DISTINCT event_id) AS scans,
    count(DISTINCT event_id) FILTER (biz_step = 'delivering') AS deliveries
FROM parsed_records
WHERE violation IS NULL
GROUP BY ALL
