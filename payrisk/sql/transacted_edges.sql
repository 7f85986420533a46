-- One edge per user and merchant pair.
SELECT user_id, merchant_id, COUNT(*) AS count, CAST(SUM(amount) AS DECIMAL(25,2)) AS total_amount
FROM transactions WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL GROUP BY 1, 2
