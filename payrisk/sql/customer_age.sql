-- Age at 2025-11-01 from a strictly parsed birth date.
WITH d AS (SELECT trans_num, try_strptime(dob, '%Y-%m-%d') AS b, dob FROM card_transactions),
v AS (SELECT trans_num, CASE WHEN strftime(b, '%Y-%m-%d') = dob THEN CAST(b AS DATE) END AS b FROM d)
SELECT trans_num, CAST(floor(date_diff('day', b, DATE '2025-11-01') / 365) AS INTEGER) AS age,
       CAST(2025 - year(b) AS INTEGER) AS age_by_year
FROM v
