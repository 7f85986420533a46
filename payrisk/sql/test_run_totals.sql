-- Result counts per run, 0 for runs without logs.
SELECT r.run_id, COALESCE(l.n, 0) AS total_tests, COALESCE(l.p, 0) AS passed_tests,
       COALESCE(l.f, 0) AS failed_tests, COALESCE(l.s, 0) AS skipped_tests
FROM test_runs r LEFT JOIN (
  SELECT run_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'passed') AS p,
         COUNT(*) FILTER (WHERE status = 'failed') AS f, COUNT(*) FILTER (WHERE status = 'skipped') AS s
  FROM test_logs GROUP BY 1) l ON l.run_id = r.run_id
