"""Scoring: hand-worked golden scores, velocity edges, the fed-back counter
and brute-force checks on the sample tables."""

import datetime as dt
import json
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from payrisk.operators import publish, scoring
from payrisk.plans import scoring as scoring_jobs
from payrisk.sources.tables import read_table

T0 = dt.datetime(2025, 9, 10, 0, 0, 0)
RISK_DDL = ("transaction_id string, user_id string, created_at timestamp, amount double, hour int, "
            "velocity bigint, avg_amount double, user_total_tx int")


def risk_frame(spark, rows):
    return spark.createDataFrame(rows, RISK_DDL)


GOLDEN = [
    # amount, hour, velocity, user average, user count, rule score, fallback score
    (500.00, 7, 2, 0.0, 5, 0, 0),
    (300.01, 6, 3, 100.00, 4, 80, 45),
    (2499.99, 12, 0, 89.50, 15, 75, 55),
    (2499.99, 3, 0, 89.50, 15, 90, 75),
    (1500.00, 4, 5, 50.00, 2, 100, 110),
]


def test_golden_rule_and_fallback_scores(spark):
    rows = [(f"t{i}", f"u{i}", T0 + dt.timedelta(hours=h), a, h, v, avg, n)
            for i, (a, h, v, avg, n, _, _) in enumerate(GOLDEN)]
    risk = risk_frame(spark, rows)
    rules = {r.transaction_id: r for r in scoring.rule_score(risk).collect()}
    fb = {r.transaction_id: r for r in scoring.fallback_score(risk).collect()}
    for i, (*_, f2, f3) in enumerate(GOLDEN):
        assert rules[f"t{i}"].risk_score == f2
        assert rules[f"t{i}"].is_fraud == (f2 >= 70)
        assert fb[f"t{i}"].score == f3
        assert fb[f"t{i}"].base_risk == 0
    status = {r.transaction_id: r.status for r in scoring.decide_status(
        scoring.rule_score(risk).withColumnRenamed("risk_score", "fraud_score")).collect()}
    assert [status[f"t{i}"] for i in range(5)] == ["succeeded", "pending", "pending", "failed", "failed"]


def test_velocity_window_edges(spark):
    hour = dt.timedelta(hours=1)
    us = dt.timedelta(microseconds=1)
    rows = [("a", "u", T0), ("b", "u", T0 + hour), ("c", "u", T0 + hour),
            ("d", "v", T0), ("e", "v", T0 + hour + us), ("f", "u", None), ("g", None, T0)]
    tx = spark.createDataFrame(rows, "transaction_id string, user_id string, created_at timestamp")
    got = {r.transaction_id: r.velocity_1h for r in scoring.velocity_1h(tx).collect()}
    # exactly one hour earlier counts; one hour and a microsecond does not; peers do not count each other
    assert got == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 0}


def _points_rows(user, specs):
    out = []
    for i, (offset_h, kind) in enumerate(specs):
        t = T0 + dt.timedelta(hours=offset_h)
        if kind == 75:   # large amount, three times the average, at night
            out.append((f"{user}{i}", user, t, 600.0, 4, 0, 100.0, 10))
        else:            # large amount and high velocity: 65 points
            out.append((f"{user}{i}", user, t, 600.0, 12, 5, 0.0, 10))
    return out


def test_velocity_copies_only_user_and_time(spark):
    """Each row is context for the next hour too; copying its other columns would double what is shuffled."""
    wide = spark.range(1000).selectExpr("'u' as user_id", "timestamp_seconds(id * 60) as created_at",
                                        "concat(id, repeat('x', 1000)) as payload")
    rows = scoring.with_velocity(wide)
    assert len(rows.collect()) == 1000 and all(len(r.payload) > 1000 for r in rows.collect())
    assert rows.agg(F.max("velocity_1h")).first()[0] == 60
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN (_copy" in plan and "THEN payload" in plan


def test_scoring_writes_messages_and_audit_records_once(spark, sf0001, scratch):
    scored = scoring_jobs.score_transactions(spark, sf0001, out_dir=scratch + "/out")
    assert sorted(os.listdir(scratch + "/out")) == ["audit", "documents", "fraud_edges", "fraud_events", "messages",
                                                    "requests", "scored"]
    for name in ("messages", "audit"):
        assert spark.read.parquet(f"{scratch}/out/{name}").count() == scored.count() > 0


def test_fed_back_counter_examples(spark):
    rows = _points_rows("a", [(0, 75), (1, 65), (2, 65), (27, 65)])
    rows += _points_rows("b", [(0, 75), (1, 75), (2, 75), (3, 75), (4, 75), (5, 65)])
    got = {r.transaction_id: (r.score, r.is_fraud) for r in scoring.fallback_score(risk_frame(spark, rows)).collect()}
    assert [got[f"a{i}"][0] for i in range(4)] == [75, 66, 66, 65]
    assert got["b5"] == (70, True)


def python_fallback(pdf, threshold=70, expiry=dt.timedelta(hours=24)):
    out = {}
    for _, g in pdf.sort_values(["user_id", "created_at", "transaction_id"]).groupby("user_id", sort=False):
        counter, exp = 0, None
        for r in g.itertuples(index=False):
            if exp is not None and r.created_at >= exp:
                counter, exp = 0, None
            s = counter + r.rule_points
            out[r.transaction_id] = (counter, s, s >= threshold)
            if s >= threshold:
                counter, exp = counter + 1, r.created_at + expiry
    return out


def test_fallback_matches_sequential_fold(spark, any_folder):
    risk = scoring.risk_features(read_table(spark, any_folder, "transactions"), read_table(spark, any_folder, "users"))
    pts = scoring.fallback_points(F.col("amount"), F.col("hour"), F.col("velocity"), F.col("avg_amount"))
    pdf = risk.select("transaction_id", "user_id", "created_at", pts.alias("rule_points")).toPandas()
    expected = python_fallback(pdf)
    got = {r.transaction_id: (r.base_risk, r.score, r.is_fraud) for r in scoring.fallback_score(risk).collect()}
    assert got == expected
    assert any(v[0] > 0 for v in got.values())


def python_risk_state(pdf, as_of, expiry=dt.timedelta(hours=24)):
    out = {}
    for user, g in pdf.sort_values(["user_id", "created_at"]).groupby("user_id"):
        counter, exp = 0, None
        for t in g["created_at"]:
            if exp is not None and t >= exp:
                counter = 0
            counter, exp = counter + 1, t + expiry
        if exp > as_of:
            out[user] = (counter, exp)
    return out


@pytest.mark.parametrize("as_of", [dt.datetime(2025, 11, 1), dt.datetime(2025, 10, 15, 12), dt.datetime(2025, 9, 20, 3)])
def test_user_risk_state_matches_sequential_fold(spark, any_folder, as_of):
    tx = read_table(spark, any_folder, "transactions")
    fr = tx.filter(F.col("is_fraud") & F.col("user_id").isNotNull() & (F.col("created_at") <= F.lit(as_of)))
    pdf = fr.select("user_id", "created_at").toPandas()
    expected = python_risk_state(pdf, pd.Timestamp(as_of))
    got = {r.user_id: (r.fraud_count, pd.Timestamp(r.expires_at)) for r in scoring.user_risk_state(tx, as_of).collect()}
    assert got == expected


def test_explode_fraud_events(spark, any_folder):
    tx = read_table(spark, any_folder, "transactions")
    vel = {r.transaction_id: r.velocity_1h for r in scoring.velocity_1h(tx).collect()}
    expected = set()
    for r in tx.filter(F.col("is_fraud")).select("transaction_id", "amount").collect():
        if r.amount is not None and r.amount > 500:
            expected.add((r.transaction_id, "amount_threshold_exceeded", "high", 30, ("amount", float(r.amount))))
        if vel.get(r.transaction_id, 0) >= 5:
            expected.add((r.transaction_id, "velocity_check_failed", "critical", 35, ("velocity", vel[r.transaction_id])))
    got = set()
    for r in scoring.explode_fraud_events(tx).collect():
        (k, v), = json.loads(r.details).items()
        got.add((r.transaction_id, r.rule_triggered, r.severity, r.score_contribution, (k, v)))
    assert got == expected and expected


def test_model_score_with_coefficients(spark, sf001):
    tx, users = read_table(spark, sf001, "transactions"), read_table(spark, sf001, "users")
    risk = scoring.risk_features(tx, users)
    coef = [0.002, 0.05, 0.3, -0.001, -0.05, 0.4, 1.0, 0.8, 1.2, 0.6]
    out = scoring.model_score(risk, coef, -4.0).join(risk.select("transaction_id", "features"), "transaction_id")
    for r in out.limit(500).collect():
        z = -4.0 + sum(c * x for c, x in zip(coef, r.features))
        p = 1 / (1 + math.exp(-z))
        assert r.source == "model"
        assert abs(r.fraud_probability - p) < 1e-12
        assert r.score == math.floor(100 * p)
        assert r.is_fraud == (p >= 0.7)
    rules = scoring.model_score(risk).groupBy("source").count().collect()
    assert [(r.source, r["count"]) for r in rules] == [("rules", risk.count())]


def test_route_events_and_documents_are_faithful_json(spark, sf001):
    tx = read_table(spark, sf001, "transactions")
    src = {r.transaction_id: r for r in tx.collect()}
    msgs = publish.route_events(tx).collect()
    assert len(msgs) == sum(1 for r in src.values() if r.is_fraud is not None)
    for m in msgs[:2000]:
        v = json.loads(m.value)
        r = src[m.key]
        assert m.topic == ("fraud.alerts" if r.is_fraud else "payment.events")
        assert v["is_fraud"] == r.is_fraud and v["fraud_score"] == r.fraud_score
        assert (v["amount"] is None) == (r.amount is None)
        if r.amount is not None:
            assert abs(v["amount"] - float(r.amount)) < 1e-9
        assert set(v) == {"transaction_id", "user_id", "merchant_id", "amount", "currency", "payment_method",
                          "card_last4", "ip_address", "device_type", "fraud_score", "is_fraud", "created_at"}
        if r.created_at is not None:
            assert dt.datetime.fromisoformat(v["created_at"]).replace(tzinfo=None) == r.created_at
    docs = publish.transaction_documents(tx).limit(500).collect()
    for d in docs:
        v = json.loads(d.document)
        assert v["transaction_id"] == d.transaction_id and "card_last4" in v


def test_sinks_do_not_duplicate_on_rerun(spark, sf0001, scratch):
    a = scoring_jobs.route_events(spark, sf0001, sink=scratch + "/topics").count()
    b = scoring_jobs.route_events(spark, sf0001, sink=scratch + "/topics").count()
    assert a == b > 0
    c = scoring_jobs.audit_log(spark, sf0001, sink=scratch + "/audit").count()
    d = scoring_jobs.audit_log(spark, sf0001, sink=scratch + "/audit").count()
    assert c == d == read_table(spark, sf0001, "transactions").count()


def test_score_transactions_end_to_end(spark, sf0001, scratch):
    out = scoring_jobs.score_transactions(spark, sf0001, out_dir=scratch + "/score")
    rows = out.collect()
    assert rows and all(0 <= r.fraud_score <= 100 for r in rows)
    assert all((r.fraud_score >= 70) == r.is_fraud for r in rows)
    fb = scoring_jobs.score_transactions(spark, sf0001, out_dir=scratch + "/score_fb", scorer="fallback")
    assert fb.count() == len(rows)


def test_generated_ids_keep_supplied_ones_and_suffix_collisions(spark):
    t = dt.datetime(2025, 9, 1, 12, 30, 5)
    rows = [("given", "usr_aaaa1234", t), (None, "usr_bbbb1234", t), (None, "usr_cccc1234", t), (None, "x9", None)]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, created_at timestamp")
    got = sorted(r.transaction_id for r in scoring.assign_transaction_ids(df).collect() if r.transaction_id)
    assert got == ["given", "txn_20250901123005_1234", "txn_20250901123005_1234_000002"]


def test_fallback_with_runs_cut_at_pauses_matches_whole_users(spark, any_folder):
    risk = scoring.risk_features(read_table(spark, any_folder, "transactions"), read_table(spark, any_folder, "users"))
    whole = {r.transaction_id: (r.base_risk, r.score) for r in scoring.fallback_score(risk).collect()}
    runs = {r.transaction_id: (r.base_risk, r.score) for r in scoring.fallback_score(risk, rows_per_task=1).collect()}
    assert whole == runs


def test_scored_and_rejected_requests_are_all_requests(spark, any_folder, scratch):
    """Requests without id, time or known user, made from the payments, are scored or listed with a reason."""
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    tx, users = read_table(spark, any_folder, "transactions"), read_table(spark, any_folder, "users")
    n = F.pmod(F.xxhash64("transaction_id"), F.lit(10))
    tx.select(*[F.when(n == i, None).otherwise(F.col(c)).alias(c) if c in ("created_at", "transaction_id") else F.col(c)
                for i, c in enumerate(tx.columns)]).write.parquet(f"{folder}/transactions.parquet")
    users.sample(0.9, seed=1).write.parquet(f"{folder}/users.parquet")
    scored = scoring_jobs.score_transactions(spark, folder, out_dir=out)
    rejected = spark.read.parquet(f"{out}/requests/valid=false")
    assert scored.count() + rejected.count() == tx.count()
    reasons = {r[0] for r in rejected.select(F.explode("reasons")).distinct().collect()}
    assert "unknown_user" in reasons and scored.filter("transaction_id like 'txn_2025%'").count() > 0
    assert scored.filter("transaction_id is null").count() == 0
