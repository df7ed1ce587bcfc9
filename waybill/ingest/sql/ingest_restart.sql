-- uses: parsed_records
WITH records AS (
    SELECT *, 2 * row_number() OVER (ORDER BY feed_offset) <= count(*) OVER () + 1 AS is_early
    FROM parsed_records
    WHERE feed_offset > 0
), half AS (
    SELECT coalesce(max(feed_offset), 0) AS highest, count(*) AS n,
        count(DISTINCT row_key) FILTER (violation IS NULL) AS scans,
        count(DISTINCT row_key) FILTER (violation IS NOT NULL) AS rejects
    FROM records
    WHERE is_early
), whole AS (
    SELECT coalesce(max(feed_offset), 0) AS highest, count(*) AS n,
        count(DISTINCT row_key) FILTER (violation IS NULL) AS scans,
        count(DISTINCT row_key) FILTER (violation IS NOT NULL) AS rejects
    FROM records
)
SELECT runs.*
FROM half, whole, (VALUES
    (1, 0, half.highest, half.n, half.scans, half.rejects),
    (2, half.highest, half.highest, whole.n - half.n, whole.scans, whole.rejects),
    (3, half.highest, whole.highest, whole.n - half.n, whole.scans, whole.rejects),
    (4, whole.highest, whole.highest, 0, whole.scans, whole.rejects)
) AS runs (run_no, cursor_before, cursor_after, records_read, scan_rows, quarantine_rows)
