-- uses: newest_landing
SELECT md5('salt-a|' || date_day) AS date__sk, date_day,
    year(date_day)::INT AS calendar_year, quarter(date_day)::INT AS calendar_quarter,
    month(date_day)::INT AS calendar_month, week(date_day)::INT AS calendar_week,
    isodow(date_day)::INT - 1 AS day_of_week, isodow(date_day) > 5 AS is_weekend
FROM (
    SELECT unnest(range(TIMESTAMP '2026-06-01', run_day + INTERVAL 1 YEAR, INTERVAL 1 DAY))::DATE AS date_day
    FROM newest_landing
)
