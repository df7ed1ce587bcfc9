-- uses: deliveries
SELECT delivered_month, grain, member, count(*) AS parcels_delivered,
    count(*) FILTER (is_on_time) AS parcels_on_time,
    count(*) FILTER (is_first_attempt_success) AS parcels_first_attempt,
    count(*) FILTER (has_exception) AS parcels_with_exception,
    avg(is_on_time::INT) AS on_time_rate, avg(is_first_attempt_success::INT) AS first_attempt_rate,
    avg(has_exception::INT) AS exception_rate
FROM (
    SELECT *, unnest(['depot', 'country', 'network']) AS grain,
        unnest([gln, coalesce(country, 'unknown'), 'all']) AS member
    FROM deliveries
    JOIN locations ON gln = destination_gln
)
GROUP BY ALL
