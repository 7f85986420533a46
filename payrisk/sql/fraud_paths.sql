-- The first 50 single-edge fraud paths (two hops cannot reach another merchant).
SELECT user_id, merchant_id, 1 AS hops, [transaction_id] AS edge_ids
FROM transactions
WHERE is_fraud AND user_id IS NOT NULL AND merchant_id IS NOT NULL
ORDER BY user_id, merchant_id, transaction_id
LIMIT 50
