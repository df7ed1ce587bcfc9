-- uses: parsed_records
-- swaps: served_records=quarantined_records
WITH contenders AS (
    SELECT event_id, feed_offset, stored_key FROM parsed_records WHERE violation IS NULL
    UNION ALL
    SELECT event_id, feed_offset, NULL FROM scan_events
), winners AS (
    SELECT stored_key FROM contenders
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY feed_offset DESC, stored_key NULLS FIRST) = 1
)
SELECT stored_key AS quarantine_key, event_id, event_time, violation,
    CASE WHEN violation IS NOT NULL THEN 'still_invalid'
         WHEN stored_key IN (SELECT stored_key FROM winners) THEN 'recovered'
         ELSE 'superseded' END AS outcome
FROM parsed_records
