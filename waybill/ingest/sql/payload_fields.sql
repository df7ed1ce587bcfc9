-- uses: json_records
SELECT feed_offset, field.id AS place, field.key, field.type, field.value,
    field.key IN (
        'eventID', 'eventTime', 'recordTime', 'feedOffset', 'epcList',
        'bizStep', 'disposition', 'bizLocation', 'readPoint'
    ) AS is_mapped
FROM json_records, json_each(body) AS field
