SELECT md5('salt-a|' || merchant_id) AS merchant__sk, merchant_id, merchant_name, merchant_segment, merchant_tier
FROM parcels
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY promised_delivery_at DESC, parcel_id DESC) = 1
