-- Schema constraint audit.
WITH r AS (
  SELECT 'unique_key' AS check_name, 'users.user_id' AS target,
         (SELECT COUNT(user_id) - COUNT(DISTINCT user_id) FROM users) AS violations
  UNION ALL SELECT 'unique_key', 'merchants.merchant_id', (SELECT COUNT(merchant_id) - COUNT(DISTINCT merchant_id) FROM merchants)
  UNION ALL SELECT 'unique_key', 'transactions.transaction_id',
               (SELECT COUNT(transaction_id) - COUNT(DISTINCT transaction_id) FROM transactions)
  UNION ALL SELECT 'unique_key', 'fraud_events.event_id', (SELECT COUNT(event_id) - COUNT(DISTINCT event_id) FROM fraud_events)
  UNION ALL SELECT 'unique_key', 'refunds.refund_id', (SELECT COUNT(refund_id) - COUNT(DISTINCT refund_id) FROM refunds)
  UNION ALL SELECT 'unique_value', 'users.email', (SELECT COUNT(email) - COUNT(DISTINCT email) FROM users)
  UNION ALL SELECT 'severity_domain', 'fraud_events.severity',
               (SELECT COUNT(*) FROM fraud_events WHERE severity NOT IN ('low', 'medium', 'high', 'critical'))
  UNION ALL SELECT 'refund_status_domain', 'refunds.status',
               (SELECT COUNT(*) FROM refunds WHERE status NOT IN ('pending', 'succeeded', 'failed', 'cancelled'))
  UNION ALL SELECT 'refund_amount_nonnegative', 'refunds.amount', (SELECT COUNT(*) FROM refunds WHERE amount < 0)
  UNION ALL SELECT 'refund_parent', 'refunds.transaction_id',
               (SELECT COUNT(*) FROM refunds r WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.transaction_id = r.transaction_id))
)
SELECT check_name, target, CAST(violations AS BIGINT) AS violations, 'error' AS severity, violations = 0 AS passed FROM r
