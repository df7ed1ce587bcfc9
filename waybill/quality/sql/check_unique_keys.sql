-- uses: parsed_records
WITH columns_checked AS (
    SELECT 'scan_feed.event_id' AS check_name, list(event_id) AS keys
    FROM scan_feed JOIN parsed_records USING (feed_offset)
    UNION ALL SELECT 'parcel_feed.parcel_id', list(parcel_id) FROM parcel_feed
    UNION ALL SELECT 'location_feed.gln', list(gln) FROM location_feed
    UNION ALL SELECT 'scan_events.event_id', list(event_id) FROM scan_events
    UNION ALL SELECT 'scan_quarantine.quarantine_key', list(quarantine_key) FROM scan_quarantine
    UNION ALL SELECT 'parcels.parcel_id', list(parcel_id) FROM parcels
    UNION ALL SELECT 'locations.gln', list(gln) FROM locations
), counted AS (
    SELECT check_name, key, count(key) AS n
    FROM (SELECT check_name, unnest(coalesce(keys, [NULL])) AS key FROM columns_checked)
    GROUP BY ALL
)
SELECT check_name, sum(n)::BIGINT AS values_checked, count(*) FILTER (n > 1) AS repeated_keys,
    (sum(n) - count(key))::BIGINT AS surplus_rows,
    first(key ORDER BY n DESC, key) FILTER (n > 1) AS worst_key, repeated_keys = 0 AS passed
FROM counted
GROUP BY check_name
