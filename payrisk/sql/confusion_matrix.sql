-- Label against prediction (stored score at 70), four cells.
WITH v AS (SELECT CASE WHEN is_fraud THEN 1 ELSE 0 END AS label, CASE WHEN fraud_score >= 70 THEN 1 ELSE 0 END AS prediction
           FROM transactions WHERE is_fraud IS NOT NULL AND fraud_score IS NOT NULL),
cells AS (SELECT l.label, p.prediction FROM range(2) l(label), range(2) p(prediction)),
c AS (SELECT cells.label, cells.prediction, COUNT(v.label) AS count
      FROM cells LEFT JOIN v ON v.label = cells.label AND v.prediction = cells.prediction GROUP BY 1, 2)
SELECT CAST(label AS INTEGER) AS label, CAST(prediction AS INTEGER) AS prediction, count,
       CASE WHEN SUM(count) OVER (PARTITION BY label) > 0 THEN count / SUM(count) OVER (PARTITION BY label) END AS share
FROM c
