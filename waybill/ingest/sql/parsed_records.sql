-- uses: json_records
WITH strings AS (
    SELECT *, list_transform(
        json_extract(body, [
            '$.eventID', '$.eventTime', '$.recordTime', '$.epcList[0]',
            '$.bizStep', '$.disposition', '$.bizLocation.id', '$.readPoint.id'
        ]),
        lambda v: CASE WHEN json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') END
    ) AS texts
    FROM json_records
), converted AS (
    SELECT *,
        list_transform(texts[2:3], lambda t: CASE
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN make_timestamp(epoch_us(try_cast(t || if(regexp_matches(t, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ)))
        END) AS times,
        list_transform(texts[4:8], lambda urn: nullif(string_split(urn, ':')[-1], '')) AS tails
    FROM strings
), flat AS (
    SELECT * EXCLUDE (body, texts, times, tails),
        nullif(texts[1], '') AS event_id, tails[1] AS parcel_id, times[1] AS event_time, times[2] AS record_time,
        tails[2] AS biz_step, tails[3] AS disposition, tails[4] AS location_gln, tails[5] AS read_point
    FROM converted
)
SELECT *,
    CASE
        WHEN coalesce(feed_offset, 0) = 0 THEN 'missing_feed_offset'
        WHEN event_id IS NULL THEN 'missing_event_id'
        WHEN parcel_id IS NULL THEN 'missing_parcel_id'
        WHEN event_time IS NULL THEN 'missing_event_time'
        WHEN record_time IS NULL THEN 'missing_record_time'
        WHEN biz_step IS NULL THEN 'missing_biz_step'
        WHEN disposition IS NULL THEN 'missing_disposition'
        WHEN location_gln IS NULL THEN 'missing_location_gln'
    END AS violation,
    coalesce(event_id, sha1(coalesce(payload, ''))) AS row_key
FROM flat
