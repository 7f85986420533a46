-- Per merchant, idle ones included.
WITH mfs AS (
  SELECT m.merchant_id, m.name AS merchant_name, m.category,
         COALESCE(a.n, 0) AS total_transactions, COALESCE(a.fr, 0) AS fraud_transactions,
         CAST(CASE WHEN a.n > 0 THEN CAST(((20000 * a.fr + a.n) // (2 * a.n)) AS DECIMAL(7,0)) * 0.01 END AS DECIMAL(5,2)) AS fraud_rate, CAST(a.s AS DECIMAL(25,2)) AS total_amount,
         CAST(a.s AS DOUBLE) / a.na AS avg_amount
  FROM merchants m
  LEFT JOIN (SELECT merchant_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_fraud) AS fr, SUM(amount) AS s,
                    NULLIF(COUNT(amount), 0) AS na
             FROM transactions GROUP BY 1) a ON a.merchant_id = m.merchant_id
)
SELECT * FROM mfs
