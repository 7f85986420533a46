-- Decision and display band from the stored score.
SELECT transaction_id, fraud_score,
       CASE WHEN fraud_score >= 90 THEN 'failed' WHEN fraud_score >= 70 THEN 'pending' ELSE 'succeeded' END AS status,
       CASE WHEN fraud_score >= 90 THEN 'blocked' WHEN fraud_score >= 70 THEN 'review' ELSE 'accepted' END AS decision,
       CASE WHEN fraud_score >= 70 THEN 'danger' WHEN fraud_score >= 40 THEN 'warning' ELSE 'success' END AS band,
       CAST(CAST(fraud_score AS DECIMAL(12,0)) / 100 AS DECIMAL(10,4)) AS probability
FROM transactions WHERE fraud_score IS NOT NULL
