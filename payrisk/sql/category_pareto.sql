-- Fraud count per category with cumulative count and percent.
WITH g AS (SELECT category, COUNT(*) AS fraud_count FROM card_transactions
           WHERE is_fraud = 1 AND category IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY fraud_count DESC, category) AS INTEGER) AS position, category, fraud_count,
       SUM(fraud_count) OVER (ORDER BY fraud_count DESC, category ROWS UNBOUNDED PRECEDING) AS cumulative_count,
       100.0 * SUM(fraud_count) OVER (ORDER BY fraud_count DESC, category ROWS UNBOUNDED PRECEDING)
         / SUM(fraud_count) OVER () AS cumulative_percent
FROM g
