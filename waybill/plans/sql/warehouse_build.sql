-- uses: dim_date, dim_location, dim_biz_step, dim_merchant, dim_parcel
-- uses: fct_parcel_scan, fct_parcel_journey, service_performance_daily
SELECT model, coalesce(len(keys), 0) AS row_count, coalesce(list_unique(keys), 0)::BIGINT AS distinct_keys,
    list_min(keys) AS min_key, list_max(keys) AS max_key
FROM (
    SELECT 'dim_date' AS model, list(date__sk) AS keys FROM dim_date
    UNION ALL SELECT 'dim_location', list(location__sk) FROM dim_location
    UNION ALL SELECT 'dim_biz_step', list(biz_step__sk) FROM dim_biz_step
    UNION ALL SELECT 'dim_merchant', list(merchant__sk) FROM dim_merchant
    UNION ALL SELECT 'dim_parcel', list(parcel__sk) FROM dim_parcel
    UNION ALL SELECT 'fct_parcel_scan', list(scan__sk) FROM fct_parcel_scan
    UNION ALL SELECT 'fct_parcel_journey', list(journey__sk) FROM fct_parcel_journey
    UNION ALL SELECT 'service_performance_daily', list(service_performance__sk) FROM service_performance_daily
)
