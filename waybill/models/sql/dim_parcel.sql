-- uses: current_parcels
SELECT md5('salt-a|' || parcel_id) AS parcel__sk,
    md5('salt-a|' || merchant_id) AS merchant__fk,
    md5('salt-a|' || coalesce(origin_gln, '_null_')) AS origin_location__fk,
    md5('salt-a|' || coalesce(destination_gln, '_null_')) AS destination_location__fk,
    parcel_id, service_level, weight_kg,
    CASE WHEN weight_kg IS NULL OR weight_kg >= 10 THEN 'heavy' WHEN weight_kg >= 2 THEN 'medium'
         ELSE 'light' END AS weight_band,
    origin_gln, destination_gln, promised_delivery_at AS promised_delivery_ts
FROM current_parcels
