-- uses: fct_parcel_journey
SELECT parcel_id, last_scan_ts, delivery_attempts
FROM fct_parcel_journey
QUALIFY coalesce(delivered_ts, returned_ts) IS NULL AND max(last_scan_ts) OVER () - last_scan_ts > INTERVAL 14 DAY
