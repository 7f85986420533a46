"""Messages, documents and audit records derived from scored payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALERT_TOPIC = "fraud.alerts"
EVENT_TOPIC = "payment.events"
JSON_OPTIONS = {"ignoreNullFields": "false",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def route_events(transactions: DataFrame) -> DataFrame:
    """One (topic, key, value) message per payment with a fraud flag: frauds
    to the alerts topic, others to the payment-events topic; the value is a
    JSON object with nulls written as null."""
    value = F.to_json(F.struct(
        "transaction_id", "user_id", "merchant_id", "amount", "currency", "payment_method",
        "card_last4", "ip_address", "device_type", "fraud_score", "is_fraud", "created_at"),
        JSON_OPTIONS)
    return transactions.filter(F.col("is_fraud").isNotNull()).select(
        F.when(F.col("is_fraud"), F.lit(ALERT_TOPIC)).otherwise(F.lit(EVENT_TOPIC)).alias("topic"),
        F.col("transaction_id").alias("key"), value.alias("value"))


def transaction_documents(transactions: DataFrame) -> DataFrame:
    """One JSON document per payment for the document store."""
    doc = F.to_json(F.struct(
        "transaction_id", "created_at", "fraud_score", "user_id", "merchant_id", "amount",
        "currency", "payment_method", "card_last4", "ip_address", "device_type"), JSON_OPTIONS)
    return transactions.select("transaction_id", doc.alias("document"))


def audit_log(transactions: DataFrame) -> DataFrame:
    """One ``transaction_created`` audit record per payment decision."""
    return transactions.select("transaction_id", F.lit("transaction_created").alias("event_type"),
                               "fraud_score", "status", F.col("created_at").alias("logged_at"))
