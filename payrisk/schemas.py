"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Allowed values of the payment service's coded columns.
CURRENCIES = ["EUR", "USD", "GBP", "CAD", "AUD"]
TRANSACTION_STATUSES = ["pending", "succeeded", "failed", "refunded", "disputed"]
SEVERITIES = ["low", "medium", "high", "critical"]
REFUND_STATUSES = ["pending", "succeeded", "failed", "cancelled"]

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("amount", T.DecimalType(15, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("card_last4", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("is_fraud", T.BooleanType()),
    T.StructField("fraud_score", T.IntegerType()),
    T.StructField("ml_fraud_probability", T.DecimalType(5, 4)),
])

# The card feed as stored, every field typed.
CARD_TRANSACTIONS = T.StructType([
    T.StructField("trans_date_trans_time", T.TimestampType()),
    T.StructField("cc_num", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("city_pop", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("trans_num", T.StringType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
])

# The 21 fields of a card prediction request, in request order, with types.
CARD_REQUEST_FIELDS = [
    ("cc_num", "string"), ("merchant", "string"), ("category", "string"),
    ("amt", "double"), ("first", "string"), ("last", "string"),
    ("gender", "string"), ("street", "string"), ("city", "string"),
    ("state", "string"), ("zip", "int"), ("lat", "double"), ("long", "double"),
    ("city_pop", "int"), ("job", "string"), ("dob", "string"),
    ("trans_num", "string"), ("merch_lat", "double"), ("merch_long", "double"),
    ("is_fraud", "int"), ("current_time", "bigint"),
]

# Columns of the card table that hold numbers, for profiling.
CARD_NUMERIC_COLUMNS = ["amt", "lat", "long", "city_pop", "zip", "unix_time",
                        "merch_lat", "merch_long", "is_fraud"]
