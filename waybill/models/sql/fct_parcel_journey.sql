-- uses: dim_parcel, parcel_milestones
SELECT parcel__sk AS journey__sk, parcel__sk AS parcel__fk, merchant__fk, origin_location__fk, destination_location__fk,
    md5('salt-a|' || delivered_ts::DATE) AS delivered_date__fk,
    parcel_id, service_level, weight_band,
    label_created_ts, collected_ts, hub_arrival_ts, hub_departure_ts, out_for_delivery_ts, delivered_ts, returned_ts,
    promised_delivery_ts, last_scan_ts, delivered_ts::DATE AS delivered_date,
    date_diff('second', collected_ts, delivered_ts) / 3600 AS total_transit_hours,
    date_diff('second', hub_arrival_ts, hub_departure_ts) / 3600 AS hub_dwell_hours,
    date_diff('second', collected_ts, hub_arrival_ts) / 3600 AS first_mile_hours,
    date_diff('second', out_for_delivery_ts, delivered_ts) / 3600 AS last_mile_hours,
    weight_kg, delivery_attempts, exception_events, scan_count,
    delivered_ts IS NOT NULL AS is_delivered,
    returned_ts IS NOT NULL AS is_returned,
    coalesce(delivered_ts <= promised_delivery_ts, false) AS is_on_time,
    is_delivered AND delivery_attempts = 1 AS is_first_attempt_success,
    exception_events > 0 AS has_exception
FROM dim_parcel
JOIN parcel_milestones USING (parcel_id)
