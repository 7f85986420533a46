-- Per day: un-joined source count against rows with a known user and merchant.
SELECT CAST(t.created_at AS DATE) AS date, COUNT(*) AS source_count,
       COUNT(u.user_id) FILTER (WHERE m.merchant_id IS NOT NULL) AS loaded_count,
       COUNT(*) - COUNT(u.user_id) FILTER (WHERE m.merchant_id IS NOT NULL) AS lost_count,
       COUNT(*) = COUNT(u.user_id) FILTER (WHERE m.merchant_id IS NOT NULL) AS passed
FROM transactions t
LEFT JOIN (SELECT DISTINCT user_id FROM users) u ON t.user_id = u.user_id
LEFT JOIN (SELECT DISTINCT merchant_id FROM merchants) m ON t.merchant_id = m.merchant_id
WHERE t.created_at IS NOT NULL
GROUP BY 1
