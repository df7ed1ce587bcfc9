-- uses: modelled_scans
-- The links that fastest routes are made of.
WITH legs AS (
    SELECT location_gln AS origin, lead(location_gln) OVER trip AS destination,
        date_diff('second', event_time, lead(event_time) OVER trip) AS seconds
    FROM modelled_scans
    WHERE biz_step IN ('departing', 'arriving') AND location_gln IN (SELECT gln FROM locations)
    WINDOW trip AS (PARTITION BY parcel_id ORDER BY event_time, event_id)
    QUALIFY biz_step = 'departing' AND lead(biz_step) OVER trip = 'arriving' AND destination <> origin
)
SELECT origin, destination, list_sort(list(seconds))[(count(*) + 1) // 2] AS cost
FROM legs
GROUP BY origin, destination
HAVING count(*) >= 3
