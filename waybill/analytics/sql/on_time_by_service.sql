-- uses: deliveries
SELECT service_level, count(*) AS parcels_delivered, count(*) FILTER (is_on_time) AS parcels_on_time,
    avg(is_on_time::INT) AS on_time_rate
FROM deliveries
GROUP BY service_level
