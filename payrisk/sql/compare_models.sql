-- Score-threshold classifiers compared on a time split at 2025-10-17.
WITH v AS (SELECT CASE WHEN created_at < TIMESTAMPTZ '2025-10-17 00:00:00+00' THEN 'train' ELSE 'test' END AS split,
                  is_fraud AS y, fraud_score FROM transactions
           WHERE is_fraud IS NOT NULL AND fraud_score IS NOT NULL AND created_at IS NOT NULL),
m AS (SELECT * FROM (VALUES ('score_50', 50), ('score_70', 70), ('score_90', 90)) t(model, th)),
c AS (SELECT model, split, COUNT(*) FILTER (WHERE y AND fraud_score >= th) AS tp,
             COUNT(*) FILTER (WHERE NOT y AND fraud_score >= th) AS fp, COUNT(*) FILTER (WHERE y AND fraud_score < th) AS fn,
             COUNT(*) FILTER (WHERE NOT y AND fraud_score < th) AS tn
      FROM v, m GROUP BY 1, 2),
s AS (SELECT model,
        max(CASE WHEN split = 'train' THEN (tp + tn) / (tp + fp + fn + tn) END) AS train_accuracy,
        max(CASE WHEN split = 'test' THEN (tp + tn) / (tp + fp + fn + tn) END) AS test_accuracy,
        max(CASE WHEN split = 'train' THEN CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END END) AS train_f1,
        max(CASE WHEN split = 'test' THEN CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END END) AS test_f1
      FROM c GROUP BY 1)
SELECT model, train_accuracy, test_accuracy, train_f1, test_f1, train_accuracy - test_accuracy > 0.05 AS overfit,
       CAST(row_number() OVER (ORDER BY test_f1 DESC, model) AS INTEGER) AS rank
FROM s
