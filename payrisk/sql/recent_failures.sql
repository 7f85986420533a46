-- Ten latest failed results.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, run_id, test_name) AS INTEGER) AS position,
         test_name, error_message, created_at, git_commit_hash
  FROM test_logs WHERE status = 'failed'
) WHERE position <= 10
