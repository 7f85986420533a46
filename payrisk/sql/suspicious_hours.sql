-- Date-hours whose rounded fraud rate is above 30 percent, with a text label.
WITH fact AS (
  SELECT t.*, u.country, m.category AS merchant_category
  FROM transactions t
  JOIN users u ON t.user_id = u.user_id
  JOIN merchants m ON t.merchant_id = m.merchant_id
  WHERE t.created_at IS NOT NULL
),
g AS (
  SELECT CAST(created_at AS DATE) AS date, CAST(hour(created_at) AS INTEGER) AS hour, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE is_fraud) AS fr, SUM(amount) AS s, COUNT(amount) AS na
  FROM fact GROUP BY 1, 2
),
hourly AS (
  SELECT date, hour, n AS total_transactions, fr AS fraud_transactions, CAST(CASE WHEN n > 0 THEN CAST(((20000 * fr + n) // (2 * n)) AS DECIMAL(7,0)) * 0.01 END AS DECIMAL(5,2)) AS fraud_rate,
         CAST(CASE WHEN na > 0 THEN CAST(sign(CAST(s * 100 AS HUGEINT)) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + na) // (2 * na)) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(15,2)) AS avg_amount
  FROM g
)
SELECT date, hour, fraud_rate,
       lpad(CAST(hour AS VARCHAR), 2, '0') || 'h: ' || CAST(CAST(round(fraud_rate, 1) AS DECIMAL(5,1)) AS VARCHAR) || '% fraud' AS label
FROM hourly WHERE fraud_rate > 30
