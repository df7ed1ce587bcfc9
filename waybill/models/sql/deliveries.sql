-- uses: fct_parcel_journey, current_parcels
-- Delivered journeys with their natural keys.
SELECT j.*, p.merchant_id, p.origin_gln, p.destination_gln, date_trunc('month', delivered_date)::DATE AS delivered_month
FROM fct_parcel_journey AS j
JOIN current_parcels AS p USING (parcel_id)
WHERE is_delivered
