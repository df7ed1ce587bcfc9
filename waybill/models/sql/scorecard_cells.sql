-- uses: deliveries, current_locations
-- The scorecard with its natural keys.
SELECT delivered_date, destination_gln, l.name AS destination_location_name, l.country AS destination_country,
    service_level,
    count(*) AS parcels_delivered,
    count(*) FILTER (is_on_time) AS parcels_on_time,
    count(*) FILTER (is_first_attempt_success) AS parcels_first_attempt,
    count(*) FILTER (has_exception) AS parcels_with_exception,
    sum(delivery_attempts)::BIGINT AS delivery_attempts,
    avg(is_on_time::INT) AS on_time_rate,
    avg(is_first_attempt_success::INT) AS first_attempt_rate,
    avg(has_exception::INT) AS exception_rate,
    avg(total_transit_hours) AS avg_transit_hours,
    avg(hub_dwell_hours) AS avg_hub_dwell_hours,
    avg(last_mile_hours) AS avg_last_mile_hours
FROM deliveries
JOIN current_locations AS l ON l.gln = destination_gln
GROUP BY ALL
