-- uses: modelled_scans
WITH visits AS (
    SELECT location_gln AS hub_gln, event_date AS arrival_date,
        date_diff('second', event_time, lead(event_time) OVER stay) / 3600 AS hours
    FROM modelled_scans
    WHERE biz_step IN ('arriving', 'departing')
        AND location_gln IN (SELECT gln FROM locations WHERE location_type = 'hub')
    WINDOW stay AS (PARTITION BY parcel_id, location_gln ORDER BY event_time, biz_step, event_id)
    QUALIFY biz_step = 'arriving' AND lead(biz_step) OVER stay = 'departing'
)
SELECT hub_gln, arrival_date, count(*) AS visits, count(*) FILTER (hours > 8) AS long_visits,
    avg(hours) AS avg_dwell_hours, median(hours) AS median_dwell_hours
FROM visits
GROUP BY ALL
