-- Refunds per merchant against its payments.
WITH r AS (
  SELECT transaction_id, COUNT(*) AS n, SUM(amount) FILTER (WHERE status = 'succeeded') AS ok
  FROM refunds GROUP BY 1
), g AS (
  SELECT t.merchant_id, COUNT(*) AS payments, SUM(t.amount) AS paid, COALESCE(SUM(r.n), 0) AS refunds,
         COUNT(r.n) AS refunded_payments, COALESCE(SUM(r.ok), 0) AS refunded
  FROM transactions t LEFT JOIN r ON r.transaction_id = t.transaction_id
  WHERE t.merchant_id IS NOT NULL GROUP BY 1
)
SELECT merchant_id, payments, CAST(paid AS DECIMAL(25,2)) AS payment_amount, refunds, refunded_payments,
       CAST(refunded AS DECIMAL(25,2)) AS refund_amount,
       CAST(CASE WHEN paid > 0 THEN CAST(sign(CAST(refunded * 1000000 AS HUGEINT)) *
            ((2 * abs(CAST(refunded * 1000000 AS HUGEINT)) + CAST(paid * 100 AS HUGEINT)) // (2 * CAST(paid * 100 AS HUGEINT)))
            AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2)) AS refund_rate
FROM g
