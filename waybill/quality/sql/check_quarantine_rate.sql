SELECT load_id, count(*) AS rows_landed, count(violation) AS rows_quarantined,
    rows_quarantined / rows_landed AS quarantine_rate,
    rows_quarantined * 100 > rows_landed AS is_breach,
    load_id = max(load_id) OVER () AS is_newest,
    is_breach AND is_newest AS fails_build
FROM (SELECT load_id, violation FROM scan_quarantine UNION ALL SELECT load_id, NULL FROM scan_events)
GROUP BY load_id
