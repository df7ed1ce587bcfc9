-- uses: modelled_scans
SELECT md5('salt-a|' || event_id) AS scan__sk,
    md5('salt-a|' || parcel_id) AS parcel__fk,
    md5('salt-a|' || location_gln) AS location__fk,
    md5('salt-a|' || biz_step || '|' || disposition) AS biz_step__fk,
    md5('salt-a|' || event_date) AS date__fk,
    event_id, parcel_id, event_time AS event_ts, event_date, record_time AS record_ts, read_point,
    lag_seconds / 3600 AS capture_lag_hours
FROM modelled_scans
