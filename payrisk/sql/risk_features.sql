-- The ten risk features per payment.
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
f AS (
  SELECT *, CASE WHEN avg_amount > 0 THEN (amount - avg_amount) / avg_amount ELSE 0 END AS amount_deviation,
         CASE WHEN amount > 500 THEN 1 ELSE 0 END AS high_amount,
         CASE WHEN hour BETWEEN 3 AND 6 THEN 1 ELSE 0 END AS unusual_hour,
         CASE WHEN velocity >= 5 THEN 1 ELSE 0 END AS high_velocity,
         CASE WHEN user_total_tx < 5 THEN 1 ELSE 0 END AS new_user
  FROM risk
)
SELECT *, [amount, hour, velocity, avg_amount, user_total_tx, amount_deviation, high_amount, unusual_hour,
           high_velocity, new_user]::DOUBLE[] AS features
FROM f
