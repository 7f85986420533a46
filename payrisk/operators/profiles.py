"""What payments say about their users: profile figures, and the history behind cases for manual review."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.numeric import avg_half_up
from payrisk.functions.timeparse import utc_literal

HOUR_US = 3_600_000_000

#: Policy sends payments with these scores, and those above this amount, to a human.
REVIEW_SCORES, REVIEW_AMOUNT = (70, 89), 5000


def refreshed_profiles(users: DataFrame, transactions: DataFrame, now: datetime) -> DataFrame:
    """The users with ``total_transactions`` and ``avg_amount`` computed from all their payments.

    Payments count whatever their status, and those without an amount count
    in the total only.  ``updated_at`` becomes ``now`` where a figure changed.
    """
    paid = transactions.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("*").cast("int").alias("_count"), avg_half_up(F.sum("amount"), F.count("amount")).alias("_mean"))
    count, mean = F.coalesce("_count", F.lit(0)), F.coalesce("_mean", F.lit(0).cast("decimal(15,2)"))
    same = F.col("total_transactions").eqNullSafe(count) & F.col("avg_amount").eqNullSafe(mean)
    return users.join(paid, "user_id", "left").withColumns({
        "updated_at": F.when(same, F.col("updated_at")).otherwise(utc_literal(now)),
        "total_transactions": count, "avg_amount": mean}).select(users.columns)


def with_history(payments: DataFrame) -> DataFrame:
    """Payments with user and time, and ``earlier_payments`` and ``earlier_frauds``: the user's strictly earlier ones.

    Payments are counted within each hour of a user, and the hours' totals are
    added up, so that a user with a third of all payments is spread over tasks.
    """
    timed = payments.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).withColumns({
        "_us": F.unix_micros("created_at"), "_hour": F.floor(F.unix_micros("created_at") / F.lit(HOUR_US))})
    fraud = F.when(F.col("is_fraud"), 1).otherwise(0)
    hours = timed.groupBy("user_id", "_hour").agg(F.count("*").alias("_payments"), F.sum(fraud).alias("_frauds"))
    before = Window.partitionBy("user_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumns({"_payments": F.sum("_payments").over(before), "_frauds": F.sum("_frauds").over(before)})
    within = Window.partitionBy("user_id", "_hour").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    counted = timed.withColumns({"_here": F.count("*").over(within), "_frauds_here": F.sum(fraud).over(within)})
    total = {"earlier_payments": F.col("_here") + F.coalesce("_payments", F.lit(0)),
             "earlier_frauds": F.coalesce("_frauds_here", F.lit(0)) + F.coalesce("_frauds", F.lit(0))}
    return counted.join(hours, ["user_id", "_hour"]).withColumns(total).select(*payments.columns, *total)


def review_cases(transactions: DataFrame, fraud_events: DataFrame, disputes: DataFrame) -> DataFrame:
    """One row per payment that policy sends to a human, with what the reviewer needs to decide.

    These are payments with a score from 70 to 89 or an amount above 5000,
    with the reasons, the rules that fired, the user's earlier payments and
    frauds, and whether the payment is disputed.
    """
    by_score = F.coalesce(F.col("fraud_score").between(*REVIEW_SCORES), F.lit(False))
    by_amount = F.coalesce(F.col("amount") > REVIEW_AMOUNT, F.lit(False))
    payments = transactions.select("transaction_id", "user_id", "merchant_id", "amount", "fraud_score", "created_at", "is_fraud")
    placeless = payments.filter(F.col("user_id").isNull() | F.col("created_at").isNull())
    none = F.lit(0).cast("bigint")
    cases = with_history(payments).unionByName(placeless.withColumns({"earlier_payments": none, "earlier_frauds": none}))
    cases = cases.filter(by_score | by_amount)
    rules = fraud_events.groupBy("transaction_id").agg(F.sort_array(F.collect_set("rule_triggered")).alias("rules"))
    disputed = disputes.select("transaction_id").distinct().withColumn("disputed", F.lit(True))
    return cases.join(rules, "transaction_id", "left").join(disputed, "transaction_id", "left").select(
        "transaction_id", "user_id", "merchant_id", "amount", "fraud_score",
        F.array_compact(F.array(F.when(by_score, "score"), F.when(by_amount, "amount"))).alias("reasons"),
        F.coalesce("rules", F.array().cast("array<string>")).alias("rules"),
        F.col("earlier_payments").cast("bigint").alias("earlier_payments"),
        F.col("earlier_frauds").cast("bigint").alias("earlier_frauds"),
        F.coalesce("disputed", F.lit(False)).alias("disputed"))
