-- uses: counted_scans
SELECT parcel_id,
    min(event_time) FILTER (biz_step = 'commissioning') AS label_created_ts,
    min(event_time) FILTER (biz_step = 'receiving') AS collected_ts,
    min(event_time) FILTER (biz_step = 'arriving' AND at_hub) AS hub_arrival_ts,
    min(event_time) FILTER (biz_step = 'departing' AND at_hub) AS hub_departure_ts,
    min(event_time) FILTER (biz_step = 'shipping') AS out_for_delivery_ts,
    min(event_time) FILTER (biz_step = 'delivering') AS delivered_ts,
    min(event_time) FILTER (disposition = 'returned') AS returned_ts,
    count(*) FILTER (biz_step = 'shipping') AS delivery_attempts,
    count(*) FILTER (step_category = 'exception') AS exception_events,
    count(*) AS scan_count,
    max(event_time) AS last_scan_ts
FROM counted_scans
GROUP BY parcel_id
