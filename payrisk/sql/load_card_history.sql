-- Card rows with strictly parsed time and birth date.
SELECT CASE WHEN strftime(try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = trans_date_trans_time
            THEN try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S') END AS trans_date_trans_time,
       cc_num, merchant, category, amt, "first", "last", gender, street, city, state, zip, lat, long, city_pop, job,
       CASE WHEN strftime(try_strptime(dob, '%Y-%m-%d'), '%Y-%m-%d') = dob THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS dob,
       trans_num, unix_time, merch_lat, merch_long, is_fraud
FROM card_transactions
