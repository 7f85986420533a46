-- Great-circle distance from home to merchant.
SELECT trans_num,
       2 * 6371 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END)) AS distance_km
FROM (SELECT trans_num,
             pow(sin((radians(merch_lat) - radians(lat)) / 2), 2)
             + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin((radians(merch_long) - radians(long)) / 2), 2) AS a
      FROM card_transactions)
