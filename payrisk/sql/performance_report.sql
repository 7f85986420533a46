-- Metrics of the stored verdicts before and after 2025-10-01.
WITH v AS (SELECT CASE WHEN created_at < TIMESTAMPTZ '2025-10-01 00:00:00+00' THEN 'reference' ELSE 'current' END AS dataset,
                  is_fraud AS y, fraud_score >= 70 AS p
           FROM transactions WHERE is_fraud IS NOT NULL AND fraud_score IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT dataset, COUNT(*) AS rows, COUNT(*) FILTER (WHERE y AND p) AS tp, COUNT(*) FILTER (WHERE NOT y AND p) AS fp,
             COUNT(*) FILTER (WHERE y AND NOT p) AS fn, COUNT(*) FILTER (WHERE NOT y AND NOT p) AS tn FROM v GROUP BY 1)
SELECT dataset, rows, (tp + tn) / rows AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
FROM c
