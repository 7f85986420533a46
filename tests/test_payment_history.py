"""Loads and jobs that follow payments over time: fact table changes, profiles, intake, review cases and the payment model."""

import os
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from payrisk.operators import profiles, scoring
from payrisk.plans import marts as mart_jobs
from payrisk.plans import scoring as scoring_jobs
from payrisk.sources.tables import read_table

T0 = datetime(2025, 9, 1, 12)


def copy_tables(spark, source, target, *names):
    for name in names:
        read_table(spark, source, name).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_a_full_run_empties_dates_that_lost_their_rows(spark, sf0001, scratch):
    fact = mart_jobs.load_fact(spark, sf0001)
    path = f"{scratch}/mart"
    daily = mart_jobs.MARTS["daily_stats"]
    mart_jobs.publish_mart(spark, daily(fact), "daily_stats", path)
    rest = daily(fact.filter("to_date(created_at) > '2025-09-02'"))
    assert mart_jobs.publish_mart(spark, rest, "daily_stats", path).count() == rest.count()
    gone = datetime(2025, 9, 3).date()
    mart_jobs.publish_mart(spark, rest.limit(0), "daily_stats", path, gone)
    assert spark.read.parquet(path).filter(F.col("date") == F.lit(gone)).count() == 0
    assert spark.read.parquet(path).count() == rest.count() - 1


def test_refreshing_profiles_twice_changes_nothing(spark, sf0001, scratch):
    copy_tables(spark, sf0001, scratch, "transactions")
    now = datetime(2025, 11, 2)
    first = scoring_jobs.refresh_user_profiles(spark, sf0001, scratch, now)
    again = scoring_jobs.refresh_user_profiles(spark, scratch, f"{scratch}/again", now + timedelta(days=1))
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    old = {r.user_id: r for r in read_table(spark, sf0001, "users").collect()}
    paid = defaultdict(list)
    for t in read_table(spark, sf0001, "transactions").collect():
        paid[t.user_id].append(t.amount)
    for row in first.collect():
        amounts = [a for a in paid[row.user_id] if a is not None]
        mean = (Fraction(sum(amounts)) / len(amounts) * 100 + Fraction(1, 2)) // 1 if amounts else 0
        assert (row.total_transactions, int(row.avg_amount * 100)) == (len(paid[row.user_id]), mean)
        same = (row.total_transactions, row.avg_amount) == (old[row.user_id].total_transactions, old[row.user_id].avg_amount)
        assert row.updated_at == (old[row.user_id].updated_at if same else now)


def test_intake_numbers_requests_that_would_share_an_id(spark):
    users = spark.createDataFrame([("u1234",), ("x1234",), ("4_000002",)], "user_id string")
    rows = [("a", "u1234", T0), ("b", "u1234", T0), ("c", "x1234", T0), ("d", "u1234", None), ("e", "u1234", None),
            ("f", "none", T0), ("g", None, T0), ("h", "4_000002", T0)]
    schema = """transaction_id string, user_id string, created_at timestamp, merchant_id string, amount decimal(15,2),
                currency string, payment_method string, card_last4 string, ip_address string, device_type string"""
    requests = spark.createDataFrame([(*r, "m", Decimal(5), None, "card", None, None, None) for r in rows], schema)
    got = {r.transaction_id: r for r in scoring.take_in(requests, users).collect()}
    ids = [r.payment_id for r in got.values() if r.accepted]
    assert len(set(ids)) == len(ids) == 6
    assert got["a"].payment_id == "txn_20250901120000_1234" and got["b"].payment_id == "txn_20250901120000_1234_000002"
    assert got["f"].reasons == ["unknown_user"] and got["g"].reasons == ["missing_user_id"]
    again = {r.transaction_id: r.payment_id for r in scoring.take_in(requests.repartition(5), users).collect()}
    assert again == {k: r.payment_id for k, r in got.items()}


def test_made_ids_differ_from_supplied_ones(spark):
    rows = [(None, "u1234", T0), (None, "x1234", T0), ("txn_20250901120000_1234", "u", T0),
            ("txn_20250901120000_1234_000007", "u", T0)]
    got = scoring.assign_transaction_ids(spark.createDataFrame(rows, "transaction_id string, user_id string, created_at timestamp"))
    ids = sorted(r.transaction_id for r in got.collect())
    assert ids == [f"txn_20250901120000_1234{e}" for e in ("", "_000007", "_000008", "_000009")]


def test_history_of_a_busy_user(spark):
    rows = [(str(i), "busy" if i % 3 else f"u{i % 4}", T0 + timedelta(minutes=i * 7 // 3 * 3), i % 5 == 0) for i in range(600)]
    got = profiles.with_history(spark.createDataFrame(rows, "transaction_id string, user_id string, created_at timestamp, is_fraud boolean"))
    for row in got.collect():
        earlier = [r for r in rows if r[1] == row.user_id and r[2] < row.created_at]
        assert (row.earlier_payments, row.earlier_frauds) == (len(earlier), sum(r[3] for r in earlier))
