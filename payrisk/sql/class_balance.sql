-- Count and share of each label.
SELECT is_fraud, COUNT(*) AS count, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM card_transactions GROUP BY 1
