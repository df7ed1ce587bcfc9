-- uses: served_parcels, utc_parcels
WITH compared AS (
    SELECT f.parcel_id, f.record_no, p.parcel_id IS NULL AS is_new, concat_ws(',',
        if(f.merchant_id IS DISTINCT FROM p.merchant_id, 'merchant_id', NULL),
        if(f.merchant_name IS DISTINCT FROM p.merchant_name, 'merchant_name', NULL),
        if(f.merchant_segment IS DISTINCT FROM p.merchant_segment, 'merchant_segment', NULL),
        if(f.merchant_tier IS DISTINCT FROM p.merchant_tier, 'merchant_tier', NULL),
        if(f.service_level IS DISTINCT FROM p.service_level, 'service_level', NULL),
        if(f.weight_kg IS DISTINCT FROM p.weight_kg, 'weight_kg', NULL),
        if(f.origin_gln IS DISTINCT FROM p.origin_gln, 'origin_gln', NULL),
        if(f.destination_gln IS DISTINCT FROM p.destination_gln, 'destination_gln', NULL),
        if(f.promised_delivery_at IS DISTINCT FROM p.promised_delivery_at, 'promised_delivery_at', NULL)
    ) AS differences
    FROM served_parcels AS f
    LEFT JOIN utc_parcels AS p ON p.parcel_id = f.parcel_id
)
SELECT parcel_id, if(is_new, 'new', 'changed') AS change, if(is_new, NULL, differences) AS changed_columns, record_no
FROM compared
WHERE differences <> ''
