-- uses: modelled_scans, routinely_built_scans
WITH days AS (
    SELECT event_date, count(*) AS missing_scans, count(DISTINCT parcel_id) AS parcels_affected,
        max(landed_at::DATE - event_date)::INT AS max_days_late
    FROM modelled_scans ANTI JOIN routinely_built_scans USING (event_id)
    GROUP BY event_date
), range_starts AS (
    SELECT event_date AS day FROM days EXCEPT SELECT event_date + 1 FROM days
), range_ends AS (
    SELECT event_date + 1 AS day FROM days EXCEPT SELECT event_date FROM days
)
SELECT *,
    (SELECT max(day) FROM range_starts WHERE day <= event_date) AS backfill_start,
    (SELECT min(day) FROM range_ends WHERE day > event_date) AS backfill_end
FROM days
