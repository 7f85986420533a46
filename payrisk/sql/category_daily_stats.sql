-- Per day and merchant category: counts, amount total and mean computed last.
WITH fact AS (
  SELECT t.*, u.country, m.category AS merchant_category
  FROM transactions t
  JOIN users u ON t.user_id = u.user_id
  JOIN merchants m ON t.merchant_id = m.merchant_id
  WHERE t.created_at IS NOT NULL
),
g AS (
  SELECT CAST(created_at AS DATE) AS date, merchant_category, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_fraud) AS fr,
         SUM(amount) AS s, COUNT(amount) AS na
  FROM fact GROUP BY 1, 2
)
SELECT date, merchant_category, n AS total_transactions, fr AS fraud_transactions,
       CAST(s AS DECIMAL(25,2)) AS total_amount, na AS amount_count, CAST(CASE WHEN na > 0 THEN CAST(sign(CAST(s * 100 AS HUGEINT)) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + na) // (2 * na)) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(15,2)) AS avg_amount
FROM g
