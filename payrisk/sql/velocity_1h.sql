-- The user's payments in the hour before each payment.
WITH vel AS (
  SELECT a.transaction_id, a.user_id, a.created_at,
         (SELECT COUNT(*) FROM transactions b
           WHERE b.user_id = a.user_id AND b.created_at IS NOT NULL
             AND b.created_at >= a.created_at - INTERVAL 1 HOUR AND b.created_at < a.created_at) AS velocity_1h
  FROM transactions a
  WHERE a.user_id IS NOT NULL AND a.created_at IS NOT NULL
)
SELECT * FROM vel
