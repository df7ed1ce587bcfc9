-- uses: deliveries
SELECT delivered_date, count(*) AS parcels_delivered, count(*) FILTER (is_on_time) AS parcels_on_time,
    avg(is_on_time::INT) AS on_time_rate
FROM deliveries
WHERE destination_gln IN (SELECT gln FROM locations)
GROUP BY delivered_date
HAVING count(*) >= 20
