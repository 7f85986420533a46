-- Defaults and failed rules per payment request.
WITH r AS (
  SELECT transaction_id, COALESCE(currency, 'EUR') AS currency, COALESCE(device_type, 'mobile') AS device_type,
         list_filter([CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
                      CASE WHEN merchant_id IS NULL THEN 'missing_merchant_id' END,
                      CASE WHEN amount IS NULL THEN 'missing_amount' END,
                      CASE WHEN payment_method IS NULL THEN 'missing_payment_method' END,
                      CASE WHEN amount <= 0 THEN 'amount_not_positive' END,
                      CASE WHEN COALESCE(currency, 'EUR') NOT IN ('EUR', 'USD', 'GBP', 'CAD', 'AUD') THEN 'bad_currency' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM transactions
)
SELECT transaction_id, currency, device_type, len(reasons) = 0 AS valid, reasons FROM r
