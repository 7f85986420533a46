-- Dashboard figures of 2025-10-31.
WITH prev AS (
  SELECT *, try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS t0 FROM card_transactions
), prevday AS (
  SELECT * FROM prev WHERE strftime(t0, '%Y-%m-%d %H:%M:%S') = trans_date_trans_time
    AND t0 >= TIMESTAMP '2025-10-31 00:00:00' AND t0 < TIMESTAMP '2025-11-01 00:00:00'
)
SELECT COUNT(*) AS transactions, SUM(amt) FILTER (WHERE NOT isnan(amt)) AS total_amount,
       COUNT(*) FILTER (WHERE is_fraud = 1) AS fraud_transactions,
       COALESCE(SUM(amt) FILTER (WHERE is_fraud = 1 AND NOT isnan(amt)), 0) AS fraud_amount
FROM prevday
