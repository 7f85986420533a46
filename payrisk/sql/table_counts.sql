-- Row count per payment table.
SELECT 'users' AS table_name, COUNT(*) AS row_count FROM users
UNION ALL SELECT 'merchants', COUNT(*) FROM merchants
UNION ALL SELECT 'transactions', COUNT(*) FROM transactions
UNION ALL SELECT 'fraud_events', COUNT(*) FROM fraud_events
UNION ALL SELECT 'refunds', COUNT(*) FROM refunds
