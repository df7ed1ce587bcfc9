-- uses: deliveries, dim_merchant
SELECT merchant_id, delivered_month, merchant_name, merchant_tier, count(*) AS parcels_delivered,
    avg(is_on_time::INT) AS on_time_rate, avg(is_first_attempt_success::INT) AS first_attempt_rate,
    avg(has_exception::INT) AS exception_rate
FROM deliveries
JOIN dim_merchant USING (merchant_id)
GROUP BY ALL
