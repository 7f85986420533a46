-- Test figures of the 24 hours before 2025-11-01.
WITH w AS (SELECT * FROM test_logs WHERE created_at >= TIMESTAMPTZ '2025-10-31 00:00:00+00')
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE status = 'passed') AS passed,
       CASE WHEN COUNT(*) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE status = 'passed') / COUNT(*) ELSE 0 END AS success_rate,
       COALESCE(avg(floor(duration_s * 1000)), 0) AS avg_duration_ms
FROM w
