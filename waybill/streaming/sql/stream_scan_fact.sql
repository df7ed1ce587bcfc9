-- uses: fct_parcel_scan
-- swaps: current_scans=streamed_scans
SELECT scan__sk, parcel__fk, event_id, event_ts, event_date, record_ts, capture_lag_hours FROM fct_parcel_scan
