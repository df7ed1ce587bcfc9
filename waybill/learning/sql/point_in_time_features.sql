-- uses: modelled_scans, utc_parcels
WITH scans AS (
    SELECT * FROM modelled_scans JOIN utc_parcels USING (parcel_id)
), observations AS (
    SELECT parcel_id, destination_gln, min(record_time) + INTERVAL 12 HOUR AS as_of_ts
    FROM scans
    WHERE biz_step = 'commissioning'
    GROUP BY ALL
), first_deliveries AS (
    SELECT destination_gln, record_time, event_time > promised_delivery_at AS is_late
    FROM scans
    WHERE biz_step = 'delivering'
    QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY record_time, event_time) = 1
), known AS (
    SELECT parcel_id, as_of_ts, count(*) AS scans_known, last(biz_step ORDER BY event_time, event_id) AS last_step
    FROM observations
    JOIN scans USING (parcel_id)
    WHERE record_time <= as_of_ts
    GROUP BY ALL
), recent AS (
    SELECT parcel_id, count(is_late) AS recent_deliveries, count(*) FILTER (is_late) AS recent_late
    FROM observations AS o
    LEFT JOIN first_deliveries AS d
        ON d.destination_gln = o.destination_gln AND record_time > as_of_ts - INTERVAL 7 DAY AND record_time <= as_of_ts
    GROUP BY parcel_id
)
SELECT md5('salt-a|' || parcel_id) AS parcel__fk, as_of_ts, scans_known, last_step, recent_deliveries, recent_late
FROM known
JOIN recent USING (parcel_id)
