-- Chargeback outcomes per reason.
SELECT reason, COUNT(*) AS disputes, COUNT(*) FILTER (WHERE status = 'open') AS open,
       COUNT(*) FILTER (WHERE status = 'under_review') AS under_review,
       COUNT(*) FILTER (WHERE status = 'won') AS won, COUNT(*) FILTER (WHERE status = 'lost') AS lost,
       SUM(amount) AS disputed_amount,
       CASE WHEN COUNT(*) FILTER (WHERE status IN ('won', 'lost')) > 0
            THEN COUNT(*) FILTER (WHERE status = 'won') / COUNT(*) FILTER (WHERE status IN ('won', 'lost')) END AS win_rate
FROM disputes GROUP BY 1
