-- Daily counts and fraud rate over the 7 days before 2025-11-01.
WITH g AS (
  SELECT CAST(created_at AS DATE) AS date, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_fraud) AS fr
  FROM transactions
  WHERE created_at >= TIMESTAMPTZ '2025-10-25 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-11-01 00:00:00+00'
  GROUP BY 1
)
SELECT date, n AS total_transactions, fr AS fraud_transactions, CAST(CASE WHEN n > 0 THEN CAST(((20000 * fr + n) // (2 * n)) AS DECIMAL(7,0)) * 0.01 END AS DECIMAL(5,2)) AS fraud_rate FROM g
