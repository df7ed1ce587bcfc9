-- uses: parsed_records
SELECT * EXCLUDE (payload, row_key) FROM parsed_records
