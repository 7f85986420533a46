-- The morning data-quality report as of 2025-11-01.
WITH w AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE is_fraud) AS f FROM transactions
           WHERE created_at >= TIMESTAMPTZ '2025-10-02 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-11-01 00:00:00+00'),
r AS (
  SELECT 'null_check' AS check_name, 'transactions.user_id' AS target, (SELECT COUNT(*) FROM transactions WHERE user_id IS NULL) AS violations, 'error' AS severity
  UNION ALL SELECT 'null_check', 'transactions.merchant_id', (SELECT COUNT(*) FROM transactions WHERE merchant_id IS NULL), 'error'
  UNION ALL SELECT 'null_check', 'transactions.amount', (SELECT COUNT(*) FROM transactions WHERE amount IS NULL), 'error'
  UNION ALL SELECT 'null_check', 'transactions.created_at', (SELECT COUNT(*) FROM transactions WHERE created_at IS NULL), 'error'
  UNION ALL SELECT 'null_check', 'users.user_id', (SELECT COUNT(*) FROM users WHERE user_id IS NULL), 'error'
  UNION ALL SELECT 'null_check', 'users.email', (SELECT COUNT(*) FROM users WHERE email IS NULL), 'error'
  UNION ALL SELECT 'null_check', 'merchants.merchant_id', (SELECT COUNT(*) FROM merchants WHERE merchant_id IS NULL), 'error'
  UNION ALL SELECT 'amount_positive', 'transactions.amount', (SELECT COUNT(*) FROM transactions WHERE amount <= 0), 'error'
  UNION ALL SELECT 'score_range', 'transactions.fraud_score', (SELECT COUNT(*) FROM transactions WHERE fraud_score < 0 OR fraud_score > 100), 'error'
  UNION ALL SELECT 'currency_domain', 'transactions.currency',
               (SELECT COUNT(*) FROM transactions WHERE currency NOT IN ('EUR', 'USD', 'GBP', 'CAD', 'AUD')), 'error'
  UNION ALL SELECT 'status_domain', 'transactions.status',
               (SELECT COUNT(*) FROM transactions WHERE status NOT IN ('pending', 'succeeded', 'failed', 'refunded', 'disputed')), 'error'
  UNION ALL SELECT 'orphan_user', 'transactions.user_id',
               (SELECT COUNT(*) FROM transactions t WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = t.user_id)), 'error'
  UNION ALL SELECT 'orphan_merchant', 'transactions.merchant_id',
               (SELECT COUNT(*) FROM transactions t WHERE NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id = t.merchant_id)), 'error'
  UNION ALL SELECT 'orphan_transaction', 'fraud_events.transaction_id',
               (SELECT COUNT(*) FROM fraud_events e WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.transaction_id = e.transaction_id)), 'error'
  UNION ALL SELECT 'fraud_low_score', 'transactions.fraud_score', (SELECT COUNT(*) FROM transactions WHERE is_fraud AND fraud_score < 70), 'warning'
  UNION ALL SELECT 'fraud_succeeded', 'transactions.status', (SELECT COUNT(*) FROM transactions WHERE is_fraud AND status = 'succeeded'), 'warning'
  UNION ALL SELECT 'fraud_rate_30d', 'transactions.is_fraud', (SELECT CASE WHEN n > 0 AND 100.0 * f / n > 20 THEN 1 ELSE 0 END FROM w), 'warning'
)
SELECT check_name, target, CAST(violations AS BIGINT) AS violations, severity, violations = 0 AS passed FROM r
