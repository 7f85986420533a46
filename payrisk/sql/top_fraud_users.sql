-- Fraud edges per user name.
SELECT u.name, COUNT(*) AS fraud_count
FROM transactions t JOIN users u ON t.user_id = u.user_id
WHERE t.is_fraud AND t.merchant_id IS NOT NULL
GROUP BY 1
