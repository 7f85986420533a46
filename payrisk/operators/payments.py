"""Payment lookups, listings and headline figures over the payment tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.timeparse import utc_literal
from payrisk.functions.numeric import pct_half_up


def transactions_detailed(transactions: DataFrame, users: DataFrame, merchants: DataFrame,
                          fraud_events: DataFrame) -> DataFrame:
    """Each payment of a known user and merchant with their details and the
    number of fraud events recorded against it (0 when none).

    Events are counted per payment before the join, so the join never
    multiplies payment rows.
    """
    ev = fraud_events.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("fraud_events_count"))
    u = users.select("user_id", "email", F.col("name").alias("user_name"),
                     F.col("country").alias("user_country"))
    m = merchants.select("merchant_id", F.col("name").alias("merchant_name"),
                         F.col("category").alias("merchant_category"),
                         F.col("risk_score").alias("merchant_risk_score"))
    j = (transactions.join(u, "user_id").join(m, "merchant_id")
         .join(ev, "transaction_id", "left"))
    return j.select(
        "transaction_id", "amount", "currency", "status", "created_at", "is_fraud",
        "fraud_score", "ml_fraud_probability", "user_id", "email", "user_name",
        "user_country", "merchant_id", "merchant_name", "merchant_category",
        "merchant_risk_score",
        F.coalesce(F.col("fraud_events_count"), F.lit(0)).cast("bigint").alias("fraud_events_count"),
    )


def transaction_lookup(transactions: DataFrame, users: DataFrame, merchants: DataFrame,
                       ids: Iterable[str] | DataFrame) -> DataFrame:
    """Fetch payments by id with user email and name and merchant name and
    category.  ``ids`` is a list of ids or a one-column DataFrame of them;
    repeats give one row and unknown ids give none."""
    if isinstance(ids, DataFrame):
        wanted = ids.select(ids.columns[0]).toDF("transaction_id").distinct()
        tx = transactions.join(wanted, "transaction_id", "left_semi")
    else:
        tx = transactions.filter(F.col("transaction_id").isin(sorted(set(ids))))
    u = users.select("user_id", F.col("email").alias("user_email"), F.col("name").alias("user_name"))
    m = merchants.select("merchant_id", F.col("name").alias("merchant_name"),
                         F.col("category").alias("merchant_category"))
    return tx.join(u, "user_id").join(m, "merchant_id").select(
        "transaction_id", "user_id", "merchant_id", "amount", "currency", "status",
        "payment_method", "card_last4", "created_at", "ip_address", "device_type",
        "is_fraud", "fraud_score", "ml_fraud_probability", "user_email", "user_name",
        "merchant_name", "merchant_category",
    )


def list_transactions(transactions: DataFrame, limit: int = 20, offset: int = 0,
                      is_fraud: bool | None = None) -> DataFrame:
    """A newest-first page of payments, optionally only fraud or non-fraud.

    Only the first ``offset + limit`` rows are kept by a distributed top-k
    (each task keeps its own best rows), so the page costs no global sort.
    """
    df = transactions
    if is_fraud is not None:
        df = df.filter(F.col("is_fraud") == F.lit(is_fraud))
    order = [F.col("created_at").desc_nulls_last(), F.col("transaction_id").asc_nulls_last()]
    top = df.orderBy(*order).limit(offset + limit)
    w = Window.orderBy(*order)
    return (top.withColumn("position", F.row_number().over(w).cast("bigint"))
            .filter(F.col("position") > offset)
            .select("position", "transaction_id", "user_id", "merchant_id", "amount",
                    "currency", "status", "created_at", "is_fraud", "fraud_score"))


def merchant_fraud_stats(merchants: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per merchant, idle ones included: counts, fraud rate, total and mean.

    Payments are aggregated per merchant before the join to ``merchants``.
    """
    agg = transactions.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_fraud")).alias("fraud_transactions"),
        F.sum("amount").alias("_sum"),
        F.count("amount").alias("_n"),
    )
    j = merchants.select("merchant_id", F.col("name").alias("merchant_name"), "category") \
        .join(agg, "merchant_id", "left")
    total = F.coalesce(F.col("total_transactions"), F.lit(0))
    return j.select(
        "merchant_id", "merchant_name", "category",
        total.cast("bigint").alias("total_transactions"),
        F.coalesce(F.col("fraud_transactions"), F.lit(0)).cast("bigint").alias("fraud_transactions"),
        pct_half_up(F.col("fraud_transactions"), F.when(total > 0, total)).alias("fraud_rate"),
        F.col("_sum").cast("decimal(25,2)").alias("total_amount"),
        F.try_divide(F.col("_sum").cast("double"), F.col("_n").cast("double")).alias("avg_amount"),
    )


def top_merchants(merchant_stats: DataFrame, limit: int = 10) -> DataFrame:
    """The merchants with the largest payment amount; null totals and rates
    show as 0, ties go to the smaller merchant id."""
    df = merchant_stats.select(
        "merchant_id", "merchant_name", "category", "total_transactions", "fraud_transactions",
        F.coalesce(F.col("fraud_rate"), F.lit(0).cast("decimal(5,2)")).alias("fraud_rate"),
        F.coalesce(F.col("total_amount"), F.lit(0).cast("decimal(25,2)")).alias("total_amount"),
    )
    order = [F.col("total_amount").desc(), F.col("merchant_id").asc()]
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "merchant_id", "merchant_name", "category", "total_transactions",
        "fraud_transactions", "fraud_rate", "total_amount")


def fraud_rate_trend(transactions: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Daily count, fraud count and rate over ``[as_of - days, as_of)``, newest first."""
    lo = utc_literal(as_of) - F.expr(f"INTERVAL {int(days) * 24} HOURS")
    df = transactions.filter((F.col("created_at") >= lo) & (F.col("created_at") < utc_literal(as_of)))
    g = df.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_fraud")).alias("fraud_transactions"),
    )
    return g.select("date", "total_transactions", "fraud_transactions",
                    pct_half_up(F.col("fraud_transactions"), F.col("total_transactions")).alias("fraud_rate")) \
        .orderBy(F.col("date").desc())


def fraud_overview(transactions: DataFrame) -> DataFrame:
    """One row: payment count, fraud count and overall fraud rate (true counts)."""
    g = transactions.agg(F.count(F.lit(1)).alias("total_transactions"),
                         F.count_if(F.col("is_fraud")).alias("fraud_transactions"))
    return g.select("total_transactions", "fraud_transactions",
                    pct_half_up(F.col("fraud_transactions"),
                                F.when(F.col("total_transactions") > 0, F.col("total_transactions"))).alias("fraud_rate"))


def table_counts(**tables: DataFrame) -> DataFrame:
    """One labelled row count per table, all rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def live_scores(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Scores still cached at ``as_of``: each lives one hour after creation."""
    exp = F.col("created_at") + F.expr("INTERVAL 1 HOUR")
    return (transactions
            .filter(F.col("fraud_score").isNotNull() & F.col("created_at").isNotNull())
            .filter((F.col("created_at") <= utc_literal(as_of)) & (utc_literal(as_of) < exp))
            .select("transaction_id", "fraud_score", exp.alias("expires_at")))


def refund_summary(refunds: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per merchant with payments: payment count and amount, refunds against
    them, refunded payments, the amount of succeeded refunds and its share of
    the payment amount.

    Refunds are aggregated per payment before the join, and refunds whose
    payment is unknown are ignored.
    """
    per_payment = refunds.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_refunds"),
        F.sum(F.when(F.col("status") == "succeeded", F.col("amount"))).alias("_refunded"))
    tx = transactions.filter(F.col("merchant_id").isNotNull()) \
        .select("transaction_id", "merchant_id", "amount").join(per_payment, "transaction_id", "left")
    g = tx.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("_paid"),
        F.coalesce(F.sum("_refunds"), F.lit(0)).alias("refunds"),
        F.count("_refunds").alias("refunded_payments"),
        F.coalesce(F.sum("_refunded"), F.lit(0)).alias("_refund_amount"))
    paid = F.col("_paid").cast("decimal(25,2)")
    refunded = F.col("_refund_amount").cast("decimal(25,2)")
    rate = F.round(F.try_divide(refunded * F.lit(100), F.when(paid > 0, paid)), 2).cast("decimal(10,2)")
    return g.select("merchant_id", F.col("payments").cast("bigint"), paid.alias("payment_amount"),
                    F.col("refunds").cast("bigint"), F.col("refunded_payments").cast("bigint"),
                    refunded.alias("refund_amount"), rate.alias("refund_rate"))


def dispute_outcomes(disputes: DataFrame) -> DataFrame:
    """Per chargeback reason (as stored): disputes by status, disputed
    amount, and the win rate among decided disputes (won / (won + lost))."""
    s = F.col("status")
    g = disputes.groupBy("reason").agg(
        F.count(F.lit(1)).alias("disputes"), F.count_if(s == "open").alias("open"),
        F.count_if(s == "under_review").alias("under_review"), F.count_if(s == "won").alias("won"),
        F.count_if(s == "lost").alias("lost"), F.sum("amount").alias("disputed_amount"))
    decided = F.col("won") + F.col("lost")
    return g.select("reason", "disputes", "open", "under_review", "won", "lost", "disputed_amount",
                    F.when(decided > 0, F.col("won") / decided).alias("win_rate"))
