"""Payment validation, user context, velocity, risk features and scorers.

The payment service scores one request at a time; here every step is a
set-based job over a table of payments, with each payment's event time
taken as "now".  Two steps look back along a user's history:

* velocity (payments in the previous hour) and
* the expiring fraud counter (frauds in a chain with gaps under 24 hours).

Both are computed in time buckets per user: a row's look-back window spans
only its own bucket and the one before, so each row is copied once into the
next bucket as context and the window runs per (user, bucket).  A user who
makes a third of all payments is then spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.timeparse import utc_literal
from payrisk.schemas import CURRENCIES

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def _count_earlier_within(df: DataFrame, key: str, ts_us: str, span_us: int,
                          upper_us: int = -1, out: str = "n") -> DataFrame:
    """Add ``out``: rows of the same ``key`` with time in
    ``[t - span_us, t + upper_us]`` (microseconds), bucketed by ``span_us``.

    Each row is a target in its own bucket and context in the next, so the
    range window per (key, bucket) sees every row that can fall in the frame.
    Context needs no more than the key and the time, so nothing else is copied.
    """
    b = F.floor(F.col(ts_us) / F.lit(span_us))
    both = df.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1))))
    own = F.col("_copy") == 0
    both = both.select(*[c if c in (key, ts_us) else F.when(own, F.col(c)).alias(c) for c in df.columns],
                       own.alias("_own"), (b + F.col("_copy")).alias("_bucket"))
    w = Window.partitionBy(key, "_bucket").orderBy(ts_us).rangeBetween(-span_us, upper_us)
    return (both.withColumn(out, F.count(F.lit(1)).over(w))
            .filter(F.col("_own")).drop("_own", "_bucket"))


def with_velocity(transactions: DataFrame) -> DataFrame:
    """Payments with non-null user and time plus ``velocity_1h``: the same
    user's other payments with time in ``[t - 1 hour, t)``; payments at the
    same microsecond do not count each other."""
    df = (transactions.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
          .withColumn("_us", F.unix_micros("created_at")))
    return _count_earlier_within(df, "user_id", "_us", HOUR_US, -1, "velocity_1h").drop("_us")


def velocity_1h(transactions: DataFrame) -> DataFrame:
    return with_velocity(transactions.select("transaction_id", "user_id", "created_at")) \
        .select("transaction_id", "user_id", "created_at", F.col("velocity_1h").cast("bigint"))


def payment_ids(requests: DataFrame, order: Sequence[Column], taken: DataFrame | None = None) -> DataFrame:
    """Add ``payment_id``: ``txn_<yyyyMMddHHmmss>_<last 4 of user_id>`` from the creation time.

    Requests that would share an id are numbered in ``order``: the first keeps
    it, and the others get an ending like ``_000002``.  Numbering goes on after
    the ids in ``taken`` (column ``transaction_id``), so none is given twice.
    Without creation time, the time is fourteen zeros.
    """
    time = F.coalesce(F.date_format("created_at", "yyyyMMddHHmmss"), F.lit("0" * 14))
    base = F.concat(F.lit("txn_"), time, F.lit("_"), F.substring(F.coalesce("user_id", F.lit("")), -4, 4))
    numbered = requests.withColumn("_base", base)
    numbered = numbered.withColumn("_n", F.row_number().over(Window.partitionBy("_base").orderBy(*order)))
    if taken is not None:
        # The ending has six digits at least, more than the part of the user id, so an id can be read in one way only.
        parts = r"(?s)^(txn_\d{14}_.{0,4}?)(?:_(\d{6,}))?$"
        used = taken.filter(F.col("transaction_id").rlike(parts)).select(
            F.regexp_extract("transaction_id", parts, 1).alias("_base"),
            F.coalesce(F.expr(f"try_cast(regexp_extract(transaction_id, r'{parts}', 2) as long)"), F.lit(1)).alias("_last"))
        used = used.groupBy("_base").agg(F.max("_last").alias("_last"))
        numbered = numbered.join(used, "_base", "left").withColumn("_n", F.col("_n") + F.coalesce("_last", F.lit(0)))
        numbered = numbered.drop("_last")
    ending = F.when(F.col("_n") == 1, "").otherwise(F.concat(F.lit("_"), F.lpad(
        F.col("_n").cast("string"), F.greatest(F.lit(6), F.length(F.col("_n").cast("string"))), F.lit("0"))))
    return numbered.withColumn("payment_id", F.concat("_base", ending)).drop("_base", "_n")


def assign_transaction_ids(requests: DataFrame) -> DataFrame:
    """Keep a supplied ``transaction_id``; otherwise number the request (see ``payment_ids``), in the
    order of creation time and user id, so that it gets an id that no other request has.
    Requests without creation time stay without id."""
    supplied = requests.filter(F.col("transaction_id").isNotNull())
    missing = requests.filter(F.col("transaction_id").isNull())
    order = [F.col("created_at").asc_nulls_last(), F.col("user_id").asc_nulls_last(), F.xxhash64(*requests.columns)]
    named = payment_ids(missing, order, supplied)
    named = named.withColumn("transaction_id", F.when(F.col("created_at").isNotNull(), F.col("payment_id"))).drop("payment_id")
    return supplied.unionByName(named)


def validate_requests(transactions: DataFrame) -> DataFrame:
    """Read payments as requests, apply defaults and list every failed rule.

    Null currency becomes ``EUR`` and null device type ``mobile``; values are
    otherwise not trimmed or re-cased.  ``reasons`` follows rule order.
    """
    currency = F.coalesce(F.col("currency"), F.lit("EUR"))
    checks = [
        F.when(F.col("user_id").isNull(), F.lit("missing_user_id")),
        F.when(F.col("merchant_id").isNull(), F.lit("missing_merchant_id")),
        F.when(F.col("amount").isNull(), F.lit("missing_amount")),
        F.when(F.col("payment_method").isNull(), F.lit("missing_payment_method")),
        F.when(F.col("amount") <= 0, F.lit("amount_not_positive")),
        F.when(~currency.isin(CURRENCIES), F.lit("bad_currency")),
    ]
    reasons = F.array_compact(F.array(*checks))
    return transactions.select(
        "transaction_id", "user_id", "merchant_id", "amount",
        currency.alias("currency"), "payment_method", "card_last4", "ip_address",
        F.coalesce(F.col("device_type"), F.lit("mobile")).alias("device_type"),
        "created_at",
        (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"),
    )


def check_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Validated requests with their user's ``avg_amount`` and ``total_transactions``.

    One row per request.  Besides the rules of ``validate_requests``, a
    request without time has the reason ``missing_created_at`` and one whose
    user isn't stored ``unknown_user``.
    """
    known = users.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(F.struct("total_transactions", "avg_amount")).alias("_user"))
    more = F.array_compact(F.array(
        F.when(F.col("created_at").isNull(), F.lit("missing_created_at")),
        F.when(F.col("user_id").isNotNull() & F.col("_user").isNull(), F.lit("unknown_user"))))
    return (validate_requests(requests).join(known, "user_id", "left")
            .withColumn("reasons", F.concat("reasons", more)).withColumn("valid", F.size("reasons") == 0)
            .select("*", "_user.avg_amount", "_user.total_transactions").drop("_user"))


def take_in(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests with ``accepted``, ``reasons`` and, if accepted, a ``payment_id`` of their own.

    ``transaction_id`` only tells the requests apart.  Besides the rules of
    ``validate_requests``, a valid request whose user isn't stored has the
    reason ``unknown_user``.  The same requests always get the same ids.
    """
    known = users.select("user_id").filter(F.col("user_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    checked = validate_requests(requests).join(known, "user_id", "left")
    unknown = F.col("valid") & F.col("_known").isNull()
    reasons = F.when(unknown, F.array(F.lit("unknown_user"))).otherwise(F.col("reasons"))
    checked = checked.withColumns({"accepted": F.col("valid") & ~unknown, "reasons": reasons}).drop("valid", "_known")
    accepted = payment_ids(checked.filter("accepted"), [F.col("created_at").asc_nulls_last(), F.col("transaction_id")])
    return accepted.unionByName(checked.filter("not accepted").withColumn("payment_id", F.lit(None).cast("string")))


def user_context(transactions: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach stored user figures; return (accepted, rejected) payments.

    Rejected are payments whose user id is null or unknown (an anti join,
    where a null key never matches).
    """
    u = users.select("user_id",
                     F.col("total_transactions").alias("user_total_transactions"),
                     F.col("avg_amount").alias("user_avg_amount"),
                     F.col("country").alias("user_country"))
    accepted = transactions.join(u, "user_id", "inner")
    rejected = transactions.join(u.select("user_id"), "user_id", "left_anti")
    return accepted, rejected


RISK_FEATURE_NAMES = ["amount", "hour", "velocity", "avg_amount", "user_total_tx",
                      "amount_deviation", "high_amount", "unusual_hour", "high_velocity",
                      "new_user"]


def risk_features(transactions: DataFrame, users: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The ten-number risk vector of each payment with amount and time whose
    user is known, with ``user_id`` and ``created_at`` kept for later steps;
    ``carry`` names more columns to keep."""
    # Velocity counts every payment of the user, with or without an amount.
    tx = with_velocity(transactions.select("transaction_id", "user_id", "created_at", "amount", *carry)) \
        .filter(F.col("amount").isNotNull())
    return risk_vector(tx.join(users.select("user_id", "avg_amount", "total_transactions"), "user_id", "inner"), carry)


def risk_vector(payments: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The risk vector from a payment's amount, time, ``velocity_1h`` and user figures; ``carry`` names columns to keep."""
    amount = F.col("amount").cast("double")
    avg = F.coalesce(F.col("avg_amount").cast("double"), F.lit(0.0))
    cnt = F.coalesce(F.col("total_transactions"), F.lit(0)).cast("int")
    hour = F.hour("created_at").cast("int")
    out = payments.select(
        "transaction_id", "user_id", "created_at", *carry,
        amount.alias("amount"), hour.alias("hour"),
        F.col("velocity_1h").cast("bigint").alias("velocity"),
        avg.alias("avg_amount"), cnt.alias("user_total_tx"),
    ).select(
        "*",
        F.when(F.col("avg_amount") > 0, (F.col("amount") - F.col("avg_amount")) / F.col("avg_amount"))
         .otherwise(F.lit(0.0)).alias("amount_deviation"),
        F.when(F.col("amount") > 500, 1).otherwise(0).alias("high_amount"),
        F.when(F.col("hour").between(3, 6), 1).otherwise(0).alias("unusual_hour"),
        F.when(F.col("velocity") >= 5, 1).otherwise(0).alias("high_velocity"),
        F.when(F.col("user_total_tx") < 5, 1).otherwise(0).alias("new_user"),
    )
    return out.withColumn("features", F.array(*[F.col(c).cast("double") for c in RISK_FEATURE_NAMES]))


def rule_points(amount: Column, hour: Column, velocity: Column, avg: Column, count: Column) -> Column:
    """Uncapped points of the rule-based scorer."""
    return (F.when(amount > 500, 30).otherwise(0)
            + F.when(amount > 1000, 20).otherwise(0)
            + F.when((avg > 0) & (amount > avg * 3), 25).otherwise(0)
            + F.when(velocity >= 5, 35).when(velocity >= 3, 20).otherwise(0)
            + F.when(hour.between(3, 6), 15).otherwise(0)
            + F.when((count < 5) & (amount > 300), 20).otherwise(0))


def rule_score(risk: DataFrame) -> DataFrame:
    """Rule-based score capped at 100, probability score / 100, fraud at >= 70."""
    pts = rule_points(F.col("amount"), F.col("hour"), F.col("velocity"), F.col("avg_amount"),
                      F.col("user_total_tx"))
    score = F.least(pts, F.lit(100)).cast("int")
    return risk.select("transaction_id", score.alias("risk_score")).select(
        "transaction_id", "risk_score",
        (F.col("risk_score") / 100.0).alias("fraud_probability"),
        (F.col("risk_score") >= 70).alias("is_fraud"))


def fallback_points(amount: Column, hour: Column, velocity: Column, avg: Column) -> Column:
    """Points of the service's no-model branch (before the fed-back counter)."""
    return (F.when(amount > 500, 30).otherwise(0)
            + F.when((avg > 0) & (amount > avg * 3), 25).otherwise(0)
            + F.when(velocity >= 5, 35).otherwise(0)
            + F.when(hour.between(3, 6), 20).otherwise(0))


def _segment_key(df: DataFrame, key: str, ts_us: str, gap_us: int) -> DataFrame:
    """Add ``_seg``: the start time of the row's run of activity, where a run
    ends at a pause of at least ``gap_us`` between consecutive rows.

    A row starts a run when no earlier row of its key lies within the gap.
    Run starts are found per (key, gap bucket); the latest start before a
    bucket comes from a per-key window over one row per active bucket, which
    stays small even for a very active key.
    """
    starts = _count_earlier_within(df, key, ts_us, gap_us - 1, -1, "_earlier")
    starts = starts.withColumn("_start", F.when(F.col("_earlier") == 0, F.col(ts_us))).drop("_earlier")
    starts = starts.withColumn("_b", F.floor(F.col(ts_us) / F.lit(gap_us)))
    w_in = Window.partitionBy(key, "_b").orderBy(ts_us).rangeBetween(Window.unboundedPreceding, 0)
    starts = starts.withColumn("_start_in", F.max("_start").over(w_in))
    per_bucket = starts.groupBy(key, "_b").agg(F.max("_start").alias("_bmax"))
    w_prev = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_prev", F.max("_bmax").over(w_prev)).select(key, "_b", "_prev")
    return (starts.join(per_bucket, [key, "_b"], "left")
            .withColumn("_seg", F.coalesce(F.col("_start_in"), F.col("_prev")))
            .drop("_start", "_start_in", "_prev", "_b"))


FALLBACK_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("base_risk", T.IntegerType()),
    T.StructField("rule_points", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("is_fraud", T.BooleanType()),
])


def _fold_counter(batches: Iterator[pd.DataFrame], threshold: int, expiry_us: int) -> Iterator[pd.DataFrame]:
    """Fold the fed-back fraud counter over rows sorted by (user, run, time, id).

    State carries across Arrow batches, so a long run never has to fit in
    one pandas frame.
    """
    cur_key = None
    counter = 0
    expiry = None
    for pdf in batches:
        if pdf.empty:
            continue
        users = pdf["user_id"].to_numpy()
        segs = pdf["_seg"].to_numpy()
        ts = pdf["_us"].to_numpy()
        pts = pdf["rule_points"].to_numpy()
        n = len(pdf)
        base = np.zeros(n, dtype=np.int32)
        score = np.zeros(n, dtype=np.int32)
        fraud = np.zeros(n, dtype=bool)
        for i in range(n):
            k = (users[i], segs[i])
            if k != cur_key:
                cur_key, counter, expiry = k, 0, None
            t = int(ts[i])
            if expiry is not None and t >= expiry:
                counter, expiry = 0, None
            s = counter + int(pts[i])
            base[i], score[i] = counter, s
            if s >= threshold:
                fraud[i] = True
                counter += 1
                expiry = t + expiry_us
        yield pd.DataFrame({"transaction_id": pdf["transaction_id"], "user_id": pdf["user_id"],
                            "base_risk": base, "rule_points": pts.astype(np.int32),
                            "score": score, "is_fraud": fraud})


def fallback_score(risk: DataFrame, threshold: int = 70, expiry_hours: int = 24,
                   rows_per_task: int = 2_000_000) -> DataFrame:
    """The service's no-model score: rule points plus the user's live fraud
    counter, which earlier verdicts feed back; not capped.

    Rows of a user are folded in (time, id) order.  A fraud verdict raises
    the counter and renews its expiry; a row at or past the expiry sees 0.
    A pause of ``expiry_hours`` between a user's rows always resets the
    counter, so runs between such pauses are independent.  When some user
    has more than ``rows_per_task`` rows, users are cut into such runs and
    the runs are spread over tasks; inside a run the fold is sequential by
    nature.
    """
    expiry_us = expiry_hours * HOUR_US
    pts = fallback_points(F.col("amount"), F.col("hour"), F.col("velocity"), F.col("avg_amount"))
    df = risk.select("transaction_id", "user_id", F.unix_micros("created_at").alias("_us"),
                     pts.cast("int").alias("rule_points"))
    largest = df.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    if largest > rows_per_task:
        df = _segment_key(df, "user_id", "_us", expiry_us)
    else:
        df = df.withColumn("_seg", F.lit(0).cast("bigint"))
    df = (df.repartition("user_id", "_seg")
          .sortWithinPartitions("user_id", "_seg", "_us", "transaction_id"))
    return df.mapInPandas(lambda it: _fold_counter(it, threshold, expiry_us), FALLBACK_SCHEMA)


def model_score(risk: DataFrame, coefficients: Sequence[float] | None = None,
                intercept: float = 0.0, threshold: float = 0.70, carry: Sequence[str] = ()) -> DataFrame:
    """Logistic score over the ten risk features, with the rule score where
    there is no model or the probability is not finite; ``carry`` names
    columns to keep."""
    points = rule_points(F.col("amount"), F.col("hour"), F.col("velocity"), F.col("avg_amount"), F.col("user_total_tx"))
    if coefficients is not None and len(coefficients) != len(RISK_FEATURE_NAMES):
        raise ValueError("model_score needs one coefficient per risk feature")
    p = F.lit(None).cast("double")
    if coefficients is not None:
        z = F.lit(float(intercept))
        for c, name in zip(coefficients, RISK_FEATURE_NAMES):
            z = z + F.lit(float(c)) * F.col(name).cast("double")
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    ok = F.col("_p").isNotNull() & ~F.isnan("_p") & (F.abs("_p") != float("inf"))
    rules = F.col("_rules")
    return risk.withColumns({"_p": p, "_rules": F.least(points, F.lit(100)).cast("int")}).select(
        "transaction_id",
        F.when(ok, F.col("_p")).otherwise(rules / 100.0).alias("fraud_probability"),
        F.when(ok, F.floor(F.col("_p") * 100).cast("int")).otherwise(rules).alias("score"),
        F.when(ok, F.col("_p") >= threshold).otherwise(rules >= 70).alias("is_fraud"),
        F.when(ok, F.lit("model")).otherwise(F.lit("rules")).alias("source"), *carry)


def decide_status(scored: DataFrame, score_col: str = "fraud_score", carry: Sequence[str] = ()) -> DataFrame:
    """Decision from a score: >= 90 blocked (failed), >= 70 review (pending),
    else accepted (succeeded); display band >= 70 danger, >= 40 warning.
    ``carry`` names columns to keep."""
    s = F.col(score_col)
    return scored.filter(s.isNotNull()).select(
        "transaction_id", s.cast("int").alias("fraud_score"),
        F.when(s >= 90, "failed").when(s >= 70, "pending").otherwise("succeeded").alias("status"),
        F.when(s >= 90, "blocked").when(s >= 70, "review").otherwise("accepted").alias("decision"),
        F.when(s >= 70, "danger").when(s >= 40, "warning").otherwise("success").alias("band"),
        F.round(s.cast("decimal(12,0)") / F.lit(100), 4).cast("decimal(10,4)").alias("probability"), *carry,
    )


def rule_events(scored: DataFrame, velocity: str = "velocity_1h") -> DataFrame:
    """The rule events of fraud rows that carry their amount and velocity:
    amount over 500 and velocity of 5 or more, each with JSON details."""
    ev_type = T.StructType([
        T.StructField("rule_triggered", T.StringType()), T.StructField("severity", T.StringType()),
        T.StructField("score_contribution", T.IntegerType()), T.StructField("details", T.StringType())])
    amount_ev = F.when(F.col("amount") > 500, F.struct(
        F.lit("amount_threshold_exceeded").alias("rule_triggered"), F.lit("high").alias("severity"),
        F.lit(30).alias("score_contribution"),
        F.to_json(F.struct(F.col("amount").alias("amount"))).alias("details")))
    vel_ev = F.when(F.col(velocity) >= 5, F.struct(
        F.lit("velocity_check_failed").alias("rule_triggered"), F.lit("critical").alias("severity"),
        F.lit(35).alias("score_contribution"),
        F.to_json(F.struct(F.col(velocity).alias("velocity"))).alias("details")))
    evs = F.array_compact(F.array(amount_ev.cast(ev_type), vel_ev.cast(ev_type)))
    return scored.filter(F.col("is_fraud")).select("transaction_id", F.inline(evs))


def explode_fraud_events(transactions: DataFrame) -> DataFrame:
    """Rule events of each fraud payment: large amount and high velocity."""
    # Velocity counts all of a user's payments, frauds or not.
    vel_all = with_velocity(transactions.select("transaction_id", "user_id", "created_at")) \
        .select("transaction_id", "velocity_1h")
    fraud = transactions.filter(F.col("is_fraud")).select("transaction_id", "amount", "is_fraud") \
        .join(vel_all, "transaction_id", "left")
    return rule_events(fraud)


def user_risk_state(transactions: DataFrame, as_of: datetime, expiry_hours: int = 24) -> DataFrame:
    """Each user's live fraud counter at ``as_of`` from the stored verdicts.

    A fraud at or after the current expiry resets the counter before adding
    one, so the live counter is the length of the user's last chain of
    frauds with gaps under ``expiry_hours``; users whose last fraud expired
    are absent.  Only users with a fraud in the last ``expiry_hours`` are
    examined, and chains are found with bucketed windows, never one window
    over a user's whole history.
    """
    exp_us = expiry_hours * HOUR_US
    fr = (transactions.filter(F.col("is_fraud") & F.col("user_id").isNotNull()
                              & (F.col("created_at") <= utc_literal(as_of)))
          .select("user_id", F.unix_micros("created_at").alias("_us")))
    as_of_us = F.unix_micros(utc_literal(as_of).cast("timestamp"))
    live = fr.groupBy("user_id").agg(F.max("_us").alias("_last")) \
        .filter(F.col("_last") + F.lit(exp_us) > as_of_us)
    fr = fr.join(live.select("user_id"), "user_id", "left_semi")
    flagged = _count_earlier_within(fr, "user_id", "_us", exp_us - 1, -1, "_earlier")
    chain = flagged.filter(F.col("_earlier") == 0).groupBy("user_id").agg(F.max("_us").alias("_chain"))
    counted = fr.join(chain, "user_id").filter(F.col("_us") >= F.col("_chain")) \
        .groupBy("user_id").agg(F.count(F.lit(1)).alias("fraud_count"))
    return counted.join(live, "user_id").select(
        "user_id", F.col("fraud_count").cast("bigint"),
        F.timestamp_micros(F.col("_last") + F.lit(exp_us)).alias("expires_at"))
