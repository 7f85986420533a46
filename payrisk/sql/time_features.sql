-- Hour, weekday (Monday 0), month and English names.
WITH d AS (SELECT trans_num, try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS t0, trans_date_trans_time AS s
           FROM card_transactions),
v AS (SELECT trans_num, CASE WHEN strftime(t0, '%Y-%m-%d %H:%M:%S') = s THEN t0 END AS t FROM d)
SELECT trans_num, CAST(hour(t) AS INTEGER) AS trans_hour, CAST(isodow(t) - 1 AS INTEGER) AS weekday,
       CAST(month(t) AS INTEGER) AS trans_month, dayname(t) AS day_name, monthname(t) AS month_name
FROM v
