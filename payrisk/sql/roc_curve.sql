-- True- and false-positive rates at each distinct stored score.
WITH v AS (SELECT CASE WHEN is_fraud THEN 1 ELSE 0 END AS y, CAST(fraud_score AS DOUBLE) AS s
           FROM transactions WHERE is_fraud IS NOT NULL AND fraud_score IS NOT NULL),
tot AS (SELECT SUM(y) AS p, COUNT(*) - SUM(y) AS n FROM v),
g AS (SELECT s, SUM(y) AS pos, COUNT(*) - SUM(y) AS neg FROM v GROUP BY 1)
SELECT s AS threshold,
       CASE WHEN p > 0 AND n > 0 THEN SUM(neg) OVER (ORDER BY s DESC) / n END AS fpr,
       CASE WHEN p > 0 AND n > 0 THEN SUM(pos) OVER (ORDER BY s DESC) / p END AS tpr
FROM g, tot
