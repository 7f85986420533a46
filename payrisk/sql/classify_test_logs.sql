-- Test results with category, gate, whole milliseconds and cut error text.
SELECT run_id, test_name, test_file, status,
       CASE WHEN test_file LIKE '%unit%' THEN 'unit' WHEN test_file LIKE '%integration%' THEN 'integration' ELSE 'other' END AS test_category,
       CAST(CASE WHEN test_file LIKE '%unit%' THEN 1 WHEN test_file LIKE '%integration%' THEN 2 END AS INTEGER) AS test_gate,
       CAST(floor(duration_s * 1000) AS BIGINT) AS duration_ms,
       CASE WHEN status = 'failed' THEN substring(error_message, 1, 500) END AS error_message,
       created_at
FROM test_logs
