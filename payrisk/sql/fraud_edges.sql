-- One edge per fraud payment.
SELECT user_id, merchant_id, transaction_id, amount, created_at AS timestamp
FROM transactions WHERE is_fraud AND user_id IS NOT NULL AND merchant_id IS NOT NULL
