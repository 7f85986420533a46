-- Daily mart over the fact rows (known user and merchant, creation time set).
WITH fact AS (
  SELECT t.*, u.country, m.category AS merchant_category
  FROM transactions t
  JOIN users u ON t.user_id = u.user_id
  JOIN merchants m ON t.merchant_id = m.merchant_id
  WHERE t.created_at IS NOT NULL
),
g AS (
  SELECT CAST(created_at AS DATE) AS date, COUNT(*) AS n, SUM(amount) AS s, COUNT(amount) AS na,
         COUNT(*) FILTER (WHERE is_fraud) AS fr, SUM(amount) FILTER (WHERE is_fraud) AS fa,
         COUNT(DISTINCT user_id) AS uu, COUNT(DISTINCT merchant_id) AS um
  FROM fact GROUP BY 1
)
SELECT date, n AS total_transactions, CAST(s AS DECIMAL(25,2)) AS total_amount, CAST(CASE WHEN na > 0 THEN CAST(sign(CAST(s * 100 AS HUGEINT)) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + na) // (2 * na)) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(15,2)) AS avg_amount,
       fr AS fraud_transactions, CAST(COALESCE(fa, 0) AS DECIMAL(25,2)) AS fraud_amount,
       CAST(CASE WHEN n > 0 THEN CAST(((20000 * fr + n) // (2 * n)) AS DECIMAL(7,0)) * 0.01 END AS DECIMAL(5,2)) AS fraud_rate, uu AS unique_users, um AS unique_merchants
FROM g
