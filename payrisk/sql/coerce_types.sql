-- Card columns cast to their declared types: bad times and dates null, null integers 0.
SELECT trans_num,
       CASE WHEN strftime(try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = trans_date_trans_time
            THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END AS trans_date_trans_time,
       CASE WHEN strftime(try_strptime(dob, '%Y-%m-%d'), '%Y-%m-%d') = dob THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS dob,
       amt, lat, long, merch_lat, merch_long,
       COALESCE(zip, 0) AS zip, COALESCE(city_pop, 0) AS city_pop, COALESCE(is_fraud, 0) AS is_fraud,
       COALESCE(unix_time, 0) AS unix_time, cc_num, category
FROM card_transactions
