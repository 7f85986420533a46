-- First page (20 rows) of payments, newest first.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, transaction_id ASC) AS position,
         transaction_id, user_id, merchant_id, amount, currency, status, created_at, is_fraud, fraud_score
  FROM transactions
) WHERE position <= 20
