-- Holds for events whose properties already have snake_case names that no column has.
WITH judged AS (
    SELECT * REPLACE (nullif(event_type, '') AS event_type),
        CASE WHEN ts IS NULL THEN 'missing_event_time'
             WHEN user_id IS NULL THEN 'missing_user_id'
             WHEN coalesce(event_type, '') = '' THEN 'missing_event_type' END AS violation
    FROM events
)
SELECT 'landed' AS target, event_id::VARCHAR AS row_key, ts AS event_time, user_id, event_type, value,
    json(props)::VARCHAR AS extras, violation
FROM judged
WHERE violation IS NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY ts DESC, user_id DESC, event_type DESC, value DESC, extras DESC
) = 1
UNION ALL
SELECT 'quarantined', event_id::VARCHAR, ts, NULL, NULL, NULL, NULL, violation
FROM judged
WHERE violation IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts DESC, user_id DESC) = 1
