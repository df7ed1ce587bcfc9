-- Landed scans with their instants as UTC clock times, whatever the connection's time zone.
SELECT * REPLACE (
    make_timestamp(epoch_us(event_time)) AS event_time,
    make_timestamp(epoch_us(record_time)) AS record_time,
    make_timestamp(epoch_us(landed_at)) AS landed_at
)
FROM scan_events
