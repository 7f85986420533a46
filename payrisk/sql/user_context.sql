-- Payments of known users with the stored user figures.
SELECT t.transaction_id, t.user_id, u.total_transactions AS user_total_transactions,
       u.avg_amount AS user_avg_amount, u.country AS user_country
FROM transactions t JOIN users u ON t.user_id = u.user_id
