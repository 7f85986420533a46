-- Rule-based score capped at 100.
WITH vel AS (
  SELECT a.transaction_id, a.user_id, a.created_at,
         (SELECT COUNT(*) FROM transactions b
           WHERE b.user_id = a.user_id AND b.created_at IS NOT NULL
             AND b.created_at >= a.created_at - INTERVAL 1 HOUR AND b.created_at < a.created_at) AS velocity_1h
  FROM transactions a
  WHERE a.user_id IS NOT NULL AND a.created_at IS NOT NULL
),
risk AS (
  SELECT t.transaction_id, CAST(t.amount AS DOUBLE) AS amount, CAST(hour(t.created_at) AS INTEGER) AS hour,
         v.velocity_1h AS velocity, COALESCE(CAST(u.avg_amount AS DOUBLE), 0) AS avg_amount,
         CAST(COALESCE(u.total_transactions, 0) AS INTEGER) AS user_total_tx
  FROM transactions t
  JOIN users u ON t.user_id = u.user_id
  JOIN vel v ON v.transaction_id = t.transaction_id
  WHERE t.amount IS NOT NULL AND t.created_at IS NOT NULL
),
p AS (
  SELECT transaction_id,
         LEAST(100, (CASE WHEN amount > 500 THEN 30 ELSE 0 END) + (CASE WHEN amount > 1000 THEN 20 ELSE 0 END)
           + (CASE WHEN avg_amount > 0 AND amount > 3 * avg_amount THEN 25 ELSE 0 END)
           + (CASE WHEN velocity >= 5 THEN 35 WHEN velocity >= 3 THEN 20 ELSE 0 END)
           + (CASE WHEN hour BETWEEN 3 AND 6 THEN 15 ELSE 0 END)
           + (CASE WHEN user_total_tx < 5 AND amount > 300 THEN 20 ELSE 0 END)) AS s
  FROM risk
)
SELECT transaction_id, CAST(s AS INTEGER) AS risk_score, s / 100.0 AS fraud_probability, s >= 70 AS is_fraud FROM p
