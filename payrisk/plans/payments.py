"""Payment lookups, listings and headline figures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import payments
from payrisk.plans.common import DEFAULT_AS_OF
from payrisk.session import use_utc
from payrisk.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def transactions_detailed(spark: SparkSession, folder: str) -> DataFrame:
    return payments.transactions_detailed(_t(spark, folder, "transactions"), _t(spark, folder, "users"),
                                          _t(spark, folder, "merchants"), _t(spark, folder, "fraud_events"))


def transaction_lookup(spark: SparkSession, folder: str, ids=None) -> DataFrame:
    """Look up the given ids; by default every id of the table is looked up."""
    tx = _t(spark, folder, "transactions")
    wanted = ids if ids is not None else tx.select("transaction_id")
    return payments.transaction_lookup(tx, _t(spark, folder, "users"), _t(spark, folder, "merchants"), wanted)


def list_transactions(spark: SparkSession, folder: str, limit: int = 20, offset: int = 0,
                      is_fraud: bool | None = None) -> DataFrame:
    return payments.list_transactions(_t(spark, folder, "transactions"), limit, offset, is_fraud)


def merchant_fraud_stats(spark: SparkSession, folder: str) -> DataFrame:
    return payments.merchant_fraud_stats(_t(spark, folder, "merchants"), _t(spark, folder, "transactions"))


def top_merchants(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return payments.top_merchants(merchant_fraud_stats(spark, folder), limit)


def fraud_rate_trend(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return payments.fraud_rate_trend(_t(spark, folder, "transactions"), as_of, days)


def fraud_overview(spark: SparkSession, folder: str) -> DataFrame:
    return payments.fraud_overview(_t(spark, folder, "transactions"))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    names = ["users", "merchants", "transactions", "fraud_events", "refunds"]
    return payments.table_counts(**{n: _t(spark, folder, n) for n in names})


def live_scores(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return payments.live_scores(_t(spark, folder, "transactions"), as_of)


def refund_summary(spark: SparkSession, folder: str) -> DataFrame:
    return payments.refund_summary(_t(spark, folder, "refunds"), _t(spark, folder, "transactions"))


def dispute_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return payments.dispute_outcomes(_t(spark, folder, "disputes"))
