-- The compacted copy holds exactly the source rows.
SELECT * FROM transactions
