-- Each parcel's newest valid record.
WITH readable AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(try_cast(
            promised_delivery_at || if(regexp_matches(promised_delivery_at, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ
        ))) AS promised_delivery_at
    )
    FROM parcel_feed
    WHERE regexp_full_match(promised_delivery_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
)
SELECT * FROM readable
WHERE parcel_id <> '' AND merchant_id <> '' AND service_level <> '' AND promised_delivery_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY record_no DESC) = 1
