WITH filled AS (
    SELECT 'scan_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM scan_events
    UNION ALL BY NAME
    SELECT 'scan_quarantine' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM scan_quarantine
    UNION ALL BY NAME
    SELECT 'parcels' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM parcels
    UNION ALL BY NAME
    SELECT 'locations' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM locations
    UNION ALL BY NAME
    SELECT 'parcel_feed' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM parcel_feed
)
SELECT table_name, column_name, row_count, row_count - present AS null_count,
    column_name IN ('landed_at', 'load_id') OR CASE table_name
        WHEN 'scan_events' THEN column_name NOT IN ('read_point', 'extras')
        WHEN 'scan_quarantine' THEN column_name IN ('quarantine_key', 'violation')
        WHEN 'locations' THEN column_name IN ('gln', 'name', 'location_type')
        ELSE column_name IN ('parcel_id', 'merchant_id', 'service_level', 'promised_delivery_at')
    END AS is_required,
    NOT (is_required AND null_count > 0) AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present)
