-- uses: dim_merchant
SELECT check_name, offending_value, count(*) AS row_count
FROM (
    SELECT 'scan_events.biz_step' AS check_name, biz_step AS offending_value FROM scan_events
    WHERE biz_step NOT IN ('commissioning', 'receiving', 'departing', 'arriving', 'shipping', 'delivering', 'holding')
    UNION ALL
    SELECT 'parcels.service_level', service_level FROM parcels
    WHERE service_level NOT IN ('express', 'standard', 'economy')
    UNION ALL
    SELECT 'locations.location_type', location_type FROM locations WHERE location_type NOT IN ('depot', 'hub')
    UNION ALL
    SELECT 'biz_steps.step_category', step_category FROM biz_steps
    WHERE step_category NOT IN ('origin', 'linehaul', 'delivery', 'exception')
    UNION ALL
    SELECT 'scan_quarantine.violation', violation FROM scan_quarantine
    WHERE NOT regexp_full_match(
        violation, 'missing_(feed_offset|event_id|parcel_id|event_time|record_time|biz_step|disposition|location_gln)'
    )
    UNION ALL
    SELECT 'dim_merchant.merchant_tier', merchant_tier FROM dim_merchant
    WHERE merchant_tier NOT IN ('enterprise', 'mid_market', 'small_business')
)
GROUP BY ALL
