-- Area under the ROC curve from score counts.
WITH v AS (SELECT CASE WHEN is_fraud THEN 1 ELSE 0 END AS y, CAST(fraud_score AS DOUBLE) AS s
           FROM transactions WHERE is_fraud IS NOT NULL AND fraud_score IS NOT NULL),
g AS (SELECT s, SUM(y) AS pos, COUNT(*) - SUM(y) AS neg FROM v GROUP BY 1),
c AS (SELECT pos, neg, COALESCE(SUM(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN SUM(pos * below + 0.5 * pos * neg) / (SUM(pos) * SUM(neg)) END AS auc,
       CAST(COALESCE(SUM(pos), 0) AS BIGINT) AS positives, CAST(COALESCE(SUM(neg), 0) AS BIGINT) AS negatives
FROM c
