-- uses: winning_records
SELECT if(violation IS NULL, 'landed', 'quarantined') AS target, row_key, feed_offset, parcel_id, event_time, violation
FROM winning_records
