-- Missing values per card column (NaN counts in float columns).
WITH n AS (SELECT COUNT(*) AS n FROM card_transactions),
m AS (
  UNPIVOT (SELECT
    COUNT(*) FILTER (WHERE trans_date_trans_time IS NULL) AS trans_date_trans_time,
    COUNT(*) FILTER (WHERE cc_num IS NULL) AS cc_num, COUNT(*) FILTER (WHERE merchant IS NULL) AS merchant,
    COUNT(*) FILTER (WHERE category IS NULL) AS category, COUNT(*) FILTER (WHERE amt IS NULL OR isnan(amt)) AS amt,
    COUNT(*) FILTER (WHERE "first" IS NULL) AS "first", COUNT(*) FILTER (WHERE "last" IS NULL) AS "last",
    COUNT(*) FILTER (WHERE gender IS NULL) AS gender, COUNT(*) FILTER (WHERE street IS NULL) AS street,
    COUNT(*) FILTER (WHERE city IS NULL) AS city, COUNT(*) FILTER (WHERE state IS NULL) AS state,
    COUNT(*) FILTER (WHERE zip IS NULL) AS zip, COUNT(*) FILTER (WHERE lat IS NULL OR isnan(lat)) AS lat,
    COUNT(*) FILTER (WHERE long IS NULL OR isnan(long)) AS long, COUNT(*) FILTER (WHERE city_pop IS NULL) AS city_pop,
    COUNT(*) FILTER (WHERE job IS NULL) AS job, COUNT(*) FILTER (WHERE dob IS NULL) AS dob,
    COUNT(*) FILTER (WHERE trans_num IS NULL) AS trans_num, COUNT(*) FILTER (WHERE unix_time IS NULL) AS unix_time,
    COUNT(*) FILTER (WHERE merch_lat IS NULL OR isnan(merch_lat)) AS merch_lat,
    COUNT(*) FILTER (WHERE merch_long IS NULL OR isnan(merch_long)) AS merch_long,
    COUNT(*) FILTER (WHERE is_fraud IS NULL) AS is_fraud
  FROM card_transactions) ON COLUMNS(*) INTO NAME column_name VALUE missing
)
SELECT column_name, missing, 100.0 * missing / n AS missing_percent FROM m, n
