"""Payment scoring jobs: validation, context, velocity, scorers, decisions,
and the fan-out of scored payments to topics, documents, audit and graph."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import graph, profiles, publish, scoring
from payrisk.plans.common import DEFAULT_AS_OF
from payrisk.session import new_output_dir, use_utc
from payrisk.sources.sinks import COMPACT, append_new_by_key
from payrisk.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def validate_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate payment requests; accepted rows are written onward and
    rejected rows with their reasons to a rejects output."""
    out_dir = out_dir or new_output_dir(spark, "validate_requests")
    checked = scoring.validate_requests(_t(spark, folder, "transactions"))
    checked.write.mode("overwrite").partitionBy("valid").parquet(f"{out_dir}/requests")
    stored = spark.read.schema(checked.schema).parquet(f"{out_dir}/requests")
    return stored.select("transaction_id", "currency", "device_type", "valid", "reasons")


def accepted_requests(out_dir: str) -> str:
    return f"{out_dir}/requests/valid=true"


def user_context(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Payments with stored user figures; unknown or null users go to rejects."""
    out_dir = out_dir or new_output_dir(spark, "user_context")
    accepted, rejected = scoring.user_context(_t(spark, folder, "transactions"), _t(spark, folder, "users"))
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return accepted.select("transaction_id", "user_id", "user_total_transactions", "user_avg_amount", "user_country")


def payment_intake(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Take in payment requests without id: accepted ones go onward under an id
    of their own (``requests/accepted=true``), rejected ones with their reasons."""
    out_dir = out_dir or new_output_dir(spark, "payment_intake")
    taken = scoring.take_in(_t(spark, folder, "transactions"), _t(spark, folder, "users"))
    taken.write.mode("overwrite").partitionBy("accepted").parquet(f"{out_dir}/requests")
    stored = spark.read.schema(taken.schema).parquet(f"{out_dir}/requests")
    return stored.select(F.col("transaction_id").alias("request_id"), "accepted", "reasons", "payment_id")


def refresh_user_profiles(spark: SparkSession, folder: str, out_dir: str | None = None,
                          now: datetime | None = None) -> DataFrame:
    """Write the users table anew, with payment counts and average amounts that
    follow from the payments; scoring reads it from ``out_dir``."""
    out_dir = out_dir or new_output_dir(spark, "user_profiles")
    users = _t(spark, folder, "users")
    fresh = profiles.refreshed_profiles(users, _t(spark, folder, "transactions"), now or datetime.now(timezone.utc))
    fresh.write.mode("overwrite").parquet(f"{out_dir}/users.parquet")
    return spark.read.schema(users.schema).parquet(f"{out_dir}/users.parquet")


def review_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The payments that policy sends to a human, with what the reviewer needs to decide."""
    return profiles.review_cases(*(_t(spark, folder, n) for n in ("transactions", "fraud_events", "disputes")))


def velocity_1h(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment's count of the same user's payments in the hour before it."""
    return scoring.velocity_1h(_t(spark, folder, "transactions"))


def risk_features(spark: SparkSession, folder: str) -> DataFrame:
    r = scoring.risk_features(_t(spark, folder, "transactions"), _t(spark, folder, "users"))
    return r.select("transaction_id", *scoring.RISK_FEATURE_NAMES, "features")


def rule_score(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.rule_score(scoring.risk_features(_t(spark, folder, "transactions"), _t(spark, folder, "users")))


def fallback_score(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.fallback_score(scoring.risk_features(_t(spark, folder, "transactions"), _t(spark, folder, "users")))


def model_score(spark: SparkSession, folder: str, coefficients=None, intercept: float = 0.0) -> DataFrame:
    """Logistic score over the risk features; without coefficients every row
    takes the rule score."""
    risk = scoring.risk_features(_t(spark, folder, "transactions"), _t(spark, folder, "users"))
    return scoring.model_score(risk, coefficients, intercept)


def decide_status(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.decide_status(_t(spark, folder, "transactions"))


def explode_fraud_events(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.explode_fraud_events(_t(spark, folder, "transactions"))


def user_risk_state(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return scoring.user_risk_state(_t(spark, folder, "transactions"), as_of)


def route_events(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Publish one message per payment to a file sink per topic
    (``messages/topic=<topic>``); messages already delivered (same key) are
    not delivered again on a re-run."""
    sink = sink or new_output_dir(spark, "route_events")
    msgs = publish.route_events(_t(spark, folder, "transactions"))
    append_new_by_key(spark, msgs, f"{sink}/messages", ["key"], partition_by=["topic"])
    return spark.read.schema(msgs.schema).parquet(f"{sink}/messages").select("topic", "key", "value")


def transaction_documents(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Mirror payments as JSON documents, one per payment."""
    sink = sink or new_output_dir(spark, "transaction_documents")
    docs = publish.transaction_documents(_t(spark, folder, "transactions"))
    docs.select(F.col("document").alias("value")).write.mode("overwrite").text(f"{sink}/documents")
    return docs


def audit_log(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Append one audit record per payment decision, idempotently."""
    sink = sink or new_output_dir(spark, "audit_log")
    recs = publish.audit_log(_t(spark, folder, "transactions"))
    append_new_by_key(spark, recs, f"{sink}/audit", ["transaction_id"])
    return spark.read.parquet(f"{sink}/audit")


REQUEST_FIELDS = ["user_id", "merchant_id", "amount", "currency", "payment_method", "card_last4", "ip_address",
                  "device_type", "created_at"]


def score_payments(accepted: DataFrame, coefficients=None, intercept: float = 0.0, scorer: str = "rules") -> DataFrame:
    """Velocity, score and decision of each accepted request of ``check_requests``.

    ``scorer`` is 'rules' (capped rule score, or the logistic model when
    coefficients are given) or 'fallback' (uncapped, fed-back counter).
    """
    requests = scoring.with_velocity(accepted).withColumn("_request", F.struct(*REQUEST_FIELDS))
    risk = scoring.risk_vector(requests, ["_request"])
    if scorer == "fallback":
        scored = scoring.fallback_score(risk).select("transaction_id", "score", "is_fraud",
                                                     (F.col("score") / 100.0).alias("fraud_probability"))
        scored = scored.join(risk.select("transaction_id", "_request"), "transaction_id")
    else:
        scored = scoring.model_score(risk, coefficients, intercept, carry=["_request"])
    decided = scoring.decide_status(scored, "score", ["is_fraud", "fraud_probability", "_request"])
    return decided.select("transaction_id", "_request.*", "fraud_probability", "is_fraud", "status", "decision", "band",
                          "fraud_score")


def score_transactions(spark: SparkSession, folder: str, out_dir: str | None = None,
                       scorer: str = "rules") -> DataFrame:
    """End-to-end scoring of every payment request, with the fan-out to fraud
    events, topic messages, documents, audit records and graph edges, all
    derived from one persisted scored table.

    Requests without an id get one.  Those that can't be scored are under
    ``requests/valid=false`` with their reasons, so that scored and rejected
    requests together are all requests.
    """
    out_dir = out_dir or new_output_dir(spark, "score_transactions")
    tx, users = _t(spark, folder, "transactions"), _t(spark, folder, "users")
    checked = scoring.check_requests(scoring.assign_transaction_ids(tx), users)
    checked.write.mode("overwrite").options(**COMPACT).partitionBy("valid").parquet(f"{out_dir}/requests")
    accepted = spark.read.schema(checked.schema).parquet(f"{out_dir}/requests").filter("valid")
    scored_path = f"{out_dir}/scored"
    score_payments(accepted, scorer=scorer).write.mode("overwrite").options(**COMPACT).parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    scoring.explode_fraud_events(scored).write.mode("overwrite").parquet(f"{out_dir}/fraud_events")
    append_new_by_key(spark, publish.route_events(scored), f"{out_dir}/messages", ["key"], partition_by=["topic"])
    publish.transaction_documents(scored).write.mode("overwrite").options(**COMPACT).parquet(f"{out_dir}/documents")
    append_new_by_key(spark, publish.audit_log(scored), f"{out_dir}/audit", ["transaction_id"])
    graph.fraud_edges(scored).write.mode("overwrite").parquet(f"{out_dir}/fraud_edges")
    return scored.select("transaction_id", "user_id", "merchant_id", "amount", "created_at", "fraud_score",
                         "fraud_probability", "is_fraud", "status", "decision", "band")
