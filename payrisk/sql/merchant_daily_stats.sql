-- Daily mart per merchant and category.
WITH fact AS (
  SELECT t.*, u.country, m.category AS merchant_category
  FROM transactions t
  JOIN users u ON t.user_id = u.user_id
  JOIN merchants m ON t.merchant_id = m.merchant_id
  WHERE t.created_at IS NOT NULL
),
g AS (
  SELECT CAST(created_at AS DATE) AS date, merchant_id, merchant_category, COUNT(*) AS n, SUM(amount) AS s,
         COUNT(*) FILTER (WHERE is_fraud) AS fr
  FROM fact GROUP BY 1, 2, 3
)
SELECT date, merchant_id, merchant_category, n AS total_transactions, CAST(s AS DECIMAL(25,2)) AS total_amount,
       fr AS fraud_transactions, CAST(CASE WHEN n > 0 THEN CAST(((20000 * fr + n) // (2 * n)) AS DECIMAL(7,0)) * 0.01 END AS DECIMAL(5,2)) AS fraud_rate
FROM g
