-- uses: dim_date, dim_location, dim_biz_step, dim_merchant, dim_parcel
-- uses: fct_parcel_scan, fct_parcel_journey, service_performance_daily
WITH checks AS (
    SELECT 'landed_location' AS check_name, count(location_gln) AS rows_checked,
        list(location_gln) FILTER (location_gln NOT IN (SELECT gln FROM locations)) AS orphans
    FROM scan_events
    UNION ALL SELECT 'parcel_merchant', count(merchant__fk),
        list(merchant__fk) FILTER (merchant__fk NOT IN (SELECT merchant__sk FROM dim_merchant))
    FROM dim_parcel
    UNION ALL SELECT 'parcel_destination', count(destination_location__fk),
        list(destination_location__fk) FILTER (destination_location__fk NOT IN (SELECT location__sk FROM dim_location))
    FROM dim_parcel
    UNION ALL SELECT 'scan_parcel', count(parcel__fk),
        list(parcel__fk) FILTER (parcel__fk NOT IN (SELECT parcel__sk FROM dim_parcel))
    FROM fct_parcel_scan
    UNION ALL SELECT 'scan_location', count(location__fk),
        list(location__fk) FILTER (location__fk NOT IN (SELECT location__sk FROM dim_location))
    FROM fct_parcel_scan
    UNION ALL SELECT 'scan_step', count(biz_step__fk),
        list(biz_step__fk) FILTER (biz_step__fk NOT IN (SELECT biz_step__sk FROM dim_biz_step))
    FROM fct_parcel_scan
    UNION ALL SELECT 'scan_date', count(date__fk),
        list(date__fk) FILTER (date__fk NOT IN (SELECT date__sk FROM dim_date))
    FROM fct_parcel_scan
    UNION ALL SELECT 'journey_parcel', count(parcel__fk),
        list(parcel__fk) FILTER (parcel__fk NOT IN (SELECT parcel__sk FROM dim_parcel))
    FROM fct_parcel_journey
    UNION ALL SELECT 'journey_delivered_date', count(delivered_date__fk),
        list(delivered_date__fk) FILTER (delivered_date__fk NOT IN (SELECT date__sk FROM dim_date))
    FROM fct_parcel_journey
    UNION ALL SELECT 'scorecard_destination', count(destination_location__fk),
        list(destination_location__fk) FILTER (destination_location__fk NOT IN (SELECT location__sk FROM dim_location))
    FROM service_performance_daily
)
SELECT check_name, rows_checked, coalesce(list_count(orphans), 0) AS orphan_rows,
    coalesce(list_unique(orphans), 0)::BIGINT AS orphan_keys, orphan_rows = 0 AS passed
FROM checks
