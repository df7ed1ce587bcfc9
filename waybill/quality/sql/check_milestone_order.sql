-- uses: fct_parcel_journey
SELECT parcel_id, collected_ts, hub_arrival_ts, hub_departure_ts, out_for_delivery_ts, delivered_ts
FROM fct_parcel_journey
WHERE hub_arrival_ts > hub_departure_ts
    OR greatest(coalesce(collected_ts, 'infinity'), coalesce(out_for_delivery_ts, 'infinity')) > delivered_ts
