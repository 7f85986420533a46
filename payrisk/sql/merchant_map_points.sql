-- Located points with their merchant's counts and the map centre.
WITH per AS (SELECT merchant, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_fraud = 1) AS f FROM card_transactions GROUP BY 1),
pts AS (SELECT * FROM card_transactions WHERE merch_lat IS NOT NULL AND merch_long IS NOT NULL)
SELECT p.trans_num, p.merchant, p.merch_lat, p.merch_long, per.n AS merchant_transactions, per.f AS merchant_frauds,
       CASE WHEN p.is_fraud = 1 THEN 'fraud' ELSE 'legitimate' END AS layer,
       avg(p.merch_lat) OVER () AS center_lat, avg(p.merch_long) OVER () AS center_long
FROM pts p LEFT JOIN per ON per.merchant IS NOT DISTINCT FROM p.merchant
