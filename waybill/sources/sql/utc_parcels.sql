SELECT * REPLACE (
    make_timestamp(epoch_us(promised_delivery_at)) AS promised_delivery_at,
    make_timestamp(epoch_us(landed_at)) AS landed_at
)
FROM parcels
