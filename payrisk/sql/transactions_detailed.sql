-- Payments of known users and merchants with details and fraud-event counts.
SELECT t.transaction_id, t.amount, t.currency, t.status, t.created_at, t.is_fraud, t.fraud_score,
       t.ml_fraud_probability, t.user_id, u.email, u.name AS user_name, u.country AS user_country,
       t.merchant_id, m.name AS merchant_name, m.category AS merchant_category, m.risk_score AS merchant_risk_score,
       COALESCE(e.n, 0) AS fraud_events_count
FROM transactions t
JOIN users u ON t.user_id = u.user_id
JOIN merchants m ON t.merchant_id = m.merchant_id
LEFT JOIN (SELECT transaction_id, COUNT(*) AS n FROM fraud_events GROUP BY 1) e ON e.transaction_id = t.transaction_id
