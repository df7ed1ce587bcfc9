-- uses: deliveries
SELECT hub_dwell_hours > 8 AS long_dwell, count(*) AS parcels_delivered, avg(is_on_time::INT) AS on_time_rate
FROM deliveries
WHERE service_level = 'express' AND long_dwell IS NOT NULL
GROUP BY long_dwell
