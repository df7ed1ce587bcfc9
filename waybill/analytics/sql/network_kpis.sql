-- uses: deliveries
SELECT count(*) AS parcels_delivered, avg(is_on_time::INT) AS on_time_rate,
    avg(is_first_attempt_success::INT) AS first_attempt_rate, avg(has_exception::INT) AS exception_rate,
    median(hub_dwell_hours) AS median_hub_dwell_hours
FROM deliveries
