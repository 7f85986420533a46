-- Fraud merchants of every known user (all at one hop), first 50 per user.
SELECT user_id, merchant_id, 1 AS hops, fraud_edges FROM (
  SELECT t.user_id, t.merchant_id, COUNT(*) AS fraud_edges,
         row_number() OVER (PARTITION BY t.user_id ORDER BY t.merchant_id) AS pos
  FROM transactions t
  WHERE t.is_fraud AND t.merchant_id IS NOT NULL AND t.user_id IN (SELECT user_id FROM users)
  GROUP BY 1, 2
) WHERE pos <= 50
