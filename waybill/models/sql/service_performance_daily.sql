-- uses: scorecard_cells
SELECT md5(concat_ws('|', 'salt-a', delivered_date, md5('salt-a|' || destination_gln), service_level))
        AS service_performance__sk,
    md5('salt-a|' || delivered_date) AS delivered_date__fk,
    md5('salt-a|' || destination_gln) AS destination_location__fk,
    * EXCLUDE (destination_gln)
FROM scorecard_cells
