-- uses: feed_page_records
SELECT page_no, count(feed_offset) AS records, min(feed_offset) AS first_offset, max(feed_offset) AS last_offset,
    (SELECT count(*) FROM feed_page_records) AS total_count, count(*) OVER () AS total_pages
FROM (SELECT page_no, feed_offset FROM feed_page_records UNION ALL SELECT 1, NULL)
GROUP BY page_no
