-- uses: served_records, feed_cursor
SELECT (row_number() OVER (ORDER BY feed_offset) - 1) // 1000 + 1 AS page_no, feed_offset, payload
FROM served_records
WHERE feed_offset > (SELECT last_offset FROM feed_cursor)
