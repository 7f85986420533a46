-- Daily mean accuracy of the accuracy test over 30 days.
SELECT CAST(created_at AS DATE) AS date, avg(model_accuracy) AS accuracy, avg(model_accuracy) < 0.92 AS below_floor
FROM test_logs
WHERE test_name = 'test_model_accuracy_threshold' AND created_at >= TIMESTAMPTZ '2025-10-02 00:00:00+00'
GROUP BY 1
