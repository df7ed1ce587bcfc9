-- uses: payload_fields
SELECT feed_offset,
    if(
        replace(lower(key), '_', '') IN (
            'landedat', 'eventid', 'eventtime', 'recordtime', 'feedoffset',
            'parcelid', 'bizstep', 'disposition', 'locationgln', 'readpoint'
        ),
        'source_', ''
    ) || lower(regexp_replace(key, '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS field_name,
    json_extract_string(value, '$') AS field_value
FROM payload_fields
WHERE NOT is_mapped
QUALIFY row_number() OVER (PARTITION BY feed_offset, field_name ORDER BY place DESC) = 1
