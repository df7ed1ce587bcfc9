-- uses: dim_parcel, fct_parcel_scan, fct_parcel_journey
WITH served AS (
    SELECT 'dim_parcel' AS table_name, parcel__sk AS row_key, parcel__sk AS parcel_key, parcel_id FROM dim_parcel
    UNION ALL SELECT 'fct_parcel_scan', scan__sk, parcel__fk, parcel_id FROM fct_parcel_scan
    UNION ALL SELECT 'fct_parcel_journey', journey__sk, parcel__fk, parcel_id FROM fct_parcel_journey
)
SELECT 'privileged' AS audience, * FROM served
UNION ALL
SELECT 'analyst', * REPLACE (NULL AS parcel_id) FROM served
