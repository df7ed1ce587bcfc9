-- uses: utc_parcels
-- Leaves out invocation_id, which is new in every run.
SELECT parcel_id, merchant_id, merchant_name, merchant_segment, merchant_tier, service_level, weight_kg,
    origin_gln, destination_gln, promised_delivery_at AS promised_delivery_ts, load_id,
    '@data-eng' AS updated_by, 'dwh:staging:staging_parcels' AS model_path
FROM utc_parcels
