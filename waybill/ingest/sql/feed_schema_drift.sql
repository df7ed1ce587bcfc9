-- uses: payload_fields
SELECT key AS json_key,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(type) END AS json_type,
    count(*) AS records, min(feed_offset) AS first_offset, max(feed_offset) AS last_offset, is_mapped
FROM (SELECT * FROM payload_fields QUALIFY row_number() OVER (PARTITION BY feed_offset, key ORDER BY place DESC) = 1)
GROUP BY ALL
