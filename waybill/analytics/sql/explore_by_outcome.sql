-- uses: fct_parcel_journey
SELECT service_level, is_delivered, is_first_attempt_success, count(*) AS journeys,
    count(DISTINCT journey__sk) FILTER (is_delivered) AS parcels_delivered,
    count(DISTINCT journey__sk) FILTER (is_on_time) AS parcels_on_time,
    count(DISTINCT journey__sk) FILTER (is_first_attempt_success) AS parcels_first_attempt,
    avg(is_on_time::INT) FILTER (is_delivered) AS on_time_delivery_rate,
    avg(is_first_attempt_success::INT) FILTER (is_delivered) AS first_attempt_delivery_rate,
    avg(hub_dwell_hours) AS avg_hub_dwell_hours
FROM fct_parcel_journey
WHERE service_level IN ('express', 'standard')
GROUP BY ALL
