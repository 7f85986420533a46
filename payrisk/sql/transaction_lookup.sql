-- Lookup of every payment id with user and merchant details.
SELECT t.transaction_id, t.user_id, t.merchant_id, t.amount, t.currency, t.status, t.payment_method, t.card_last4,
       t.created_at, t.ip_address, t.device_type, t.is_fraud, t.fraud_score, t.ml_fraud_probability,
       u.email AS user_email, u.name AS user_name, m.name AS merchant_name, m.category AS merchant_category
FROM transactions t
JOIN users u ON t.user_id = u.user_id
JOIN merchants m ON t.merchant_id = m.merchant_id
