-- Card-number length and issuer prefix.
SELECT trans_num, CAST(length(cc_num) AS INTEGER) AS ccn_len,
       CASE WHEN regexp_full_match(substring(cc_num, 1, 6), '[0-9]{6}') THEN CAST(substring(cc_num, 1, 6) AS INTEGER) END AS bin
FROM card_transactions
