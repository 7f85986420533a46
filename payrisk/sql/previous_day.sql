-- Card transactions of 2025-10-31.
WITH prev AS (
  SELECT *, try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS t0 FROM card_transactions
), prevday AS (
  SELECT * FROM prev WHERE strftime(t0, '%Y-%m-%d %H:%M:%S') = trans_date_trans_time
    AND t0 >= TIMESTAMP '2025-10-31 00:00:00' AND t0 < TIMESTAMP '2025-11-01 00:00:00'
)
SELECT trans_num, t0 AS trans_time, cc_num, merchant, category, amt, is_fraud FROM prevday
