-- uses: fct_parcel_journey
SELECT parcel_id, label_created_ts, collected_ts, hub_arrival_ts, hub_departure_ts, out_for_delivery_ts, delivered_ts,
    returned_ts, last_scan_ts, delivery_attempts, exception_events, scan_count, is_on_time, is_first_attempt_success
FROM fct_parcel_journey
