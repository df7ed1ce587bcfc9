SELECT table_name, make_timestamp(epoch_us(landed_at))::DATE AS landing_date, count(*) AS rows_before,
    if(landing_date < DATE '2026-06-10', 0, rows_before) AS rows_after, landing_date < DATE '2026-06-10' AS expired
FROM (
    SELECT 'scan_events' AS table_name, landed_at FROM scan_events
    UNION ALL SELECT 'scan_quarantine', landed_at FROM scan_quarantine
    UNION ALL SELECT 'parcels', landed_at FROM parcels
    UNION ALL SELECT 'locations', landed_at FROM locations
)
GROUP BY table_name, landing_date
