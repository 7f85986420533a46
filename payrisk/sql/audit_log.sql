-- One audit record per payment.
SELECT transaction_id, 'transaction_created' AS event_type, fraud_score, status, created_at AS logged_at FROM transactions
