-- uses: winning_records
SELECT * FROM winning_records WHERE violation IS NULL AND feed_offset > 0
