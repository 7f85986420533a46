-- Headline counts and fraud rate.
WITH g AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE is_fraud) AS fr FROM transactions)
SELECT n AS total_transactions, fr AS fraud_transactions, CAST(CASE WHEN n > 0 THEN CAST(((20000 * fr + n) // (2 * n)) AS DECIMAL(7,0)) * 0.01 END AS DECIMAL(5,2)) AS fraud_rate FROM g
