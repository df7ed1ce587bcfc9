-- uses: parsed_records
-- Per key, the newest valid record and the newest invalid one.
SELECT * FROM parsed_records
QUALIFY row_number() OVER (PARTITION BY row_key, violation IS NULL ORDER BY feed_offset DESC) = 1
