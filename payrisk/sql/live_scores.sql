-- Scores cached at 2025-11-01 00:00: each lives one hour.
SELECT transaction_id, fraud_score, created_at + INTERVAL 1 HOUR AS expires_at
FROM transactions
WHERE fraud_score IS NOT NULL AND created_at IS NOT NULL
  AND created_at <= TIMESTAMPTZ '2025-11-01 00:00:00+00'
  AND TIMESTAMPTZ '2025-11-01 00:00:00+00' < created_at + INTERVAL 1 HOUR
