-- Flat-earth distance and the notebook's literal variant.
SELECT trans_num,
       111.12 * sqrt(pow(lat - merch_lat, 2) + pow((long - merch_long) * cos(radians((lat + merch_lat) / 2)), 2)) AS distance,
       111.12 * (pow((lat - merch_lat) * cos(radians((long + merch_long) / 2)), 2) + pow(long - merch_long, 2)) / 2 AS literal_distance
FROM card_transactions
