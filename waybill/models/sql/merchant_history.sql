-- uses: utc_parcels
WITH instants AS (
    SELECT merchant_id, promised_delivery_at AS instant, [merchant_name, merchant_segment, merchant_tier] AS declared
    FROM utc_parcels
    QUALIFY row_number() OVER (PARTITION BY merchant_id, promised_delivery_at ORDER BY parcel_id DESC) = 1
), starts AS (
    SELECT * FROM instants
    QUALIFY declared IS DISTINCT FROM lag(declared) OVER (PARTITION BY merchant_id ORDER BY instant)
), versions AS (
    SELECT merchant_id, row_number() OVER in_time::INT AS version_no,
        declared[1] AS merchant_name, declared[2] AS merchant_segment, declared[3] AS merchant_tier,
        instant AS valid_from, lead(instant) OVER in_time AS valid_to
    FROM starts
    WINDOW in_time AS (PARTITION BY merchant_id ORDER BY instant)
)
SELECT v.*, valid_to IS NULL AS is_current, count(*) AS parcel_count
FROM versions AS v
JOIN utc_parcels AS p USING (merchant_id)
WHERE promised_delivery_at >= valid_from AND (valid_to IS NULL OR promised_delivery_at < valid_to)
GROUP BY ALL
