-- Fraud count per hour of day.
WITH d AS (SELECT try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') AS t0, trans_date_trans_time AS s, is_fraud
           FROM card_transactions),
c AS (SELECT hour(t0) AS h, COUNT(*) AS n FROM d
      WHERE is_fraud = 1 AND strftime(t0, '%Y-%m-%d %H:%M:%S') = s GROUP BY 1)
SELECT CAST(h.hour AS INTEGER) AS hour, COALESCE(c.n, 0) AS fraud_count
FROM range(24) h(hour) LEFT JOIN c ON c.h = h.hour
