-- uses: deliveries, modelled_scans
WITH worst AS (
    SELECT service_level, delivered_date, destination_gln
    FROM deliveries
    WHERE NOT is_on_time AND destination_gln IN (SELECT gln FROM locations)
    GROUP BY service_level, delivered_date, destination_gln
    QUALIFY row_number() OVER (PARTITION BY service_level ORDER BY count(*) DESC, delivered_date, destination_gln) = 1
)
SELECT service_level, delivered_date, destination_gln, parcel_id, is_on_time,
    event_id, event_time AS event_ts, biz_step, location_gln
FROM worst
JOIN deliveries USING (service_level, delivered_date, destination_gln)
JOIN modelled_scans USING (parcel_id)
