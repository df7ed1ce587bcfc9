-- uses: modelled_scans, newest_landing
SELECT event_id, event_date, parcel_id, event_time AS event_ts,
    (SELECT run_day FROM newest_landing) - event_date BETWEEN 0 AND 7 AS rebuilt
FROM modelled_scans
WHERE rebuilt OR landed_at::DATE <= (SELECT run_day - 3 FROM newest_landing)
