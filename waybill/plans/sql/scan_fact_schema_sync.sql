-- uses: fct_parcel_scan, newest_landing
SELECT event_id, event_date, parcel_id,
    if((SELECT run_day FROM newest_landing) - event_date BETWEEN 0 AND 7, capture_lag_hours, NULL) AS capture_lag_hours
FROM fct_parcel_scan
