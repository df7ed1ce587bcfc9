-- uses: counted_scans, utc_parcels, newest_landing
WITH spans AS (
    SELECT parcel_id, service_level, promised_delivery_at, min(event_time) AS opened,
        coalesce(min(event_time) FILTER (biz_step = 'delivering' OR disposition = 'returned'), 'infinity') AS closed
    FROM counted_scans
    JOIN utc_parcels USING (parcel_id)
    GROUP BY ALL
), cut_offs AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-06-02', (run_day + 1)::TIMESTAMP, INTERVAL 1 DAY)) AS cut_off
    FROM newest_landing
)
SELECT cut_off::DATE - 1 AS snapshot_date, service_level, count(*) AS open_parcels,
    count(*) FILTER (promised_delivery_at < cut_off) AS overdue_parcels
FROM spans
JOIN cut_offs ON opened < cut_off AND closed >= cut_off
GROUP BY ALL
