-- uses: deliveries
SELECT delivered_date, count(*) AS journey_delivered, count(*) FILTER (is_on_time) AS journey_on_time,
    count(gln) AS scorecard_delivered, count(gln) FILTER (is_on_time) AS scorecard_on_time,
    count(*) - count(gln) AS missing_parcels, missing_parcels = 0 AS agrees
FROM deliveries
LEFT JOIN locations ON gln = destination_gln
GROUP BY delivered_date
