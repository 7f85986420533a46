"""Physical plans: column pruning, pushed filters, partition pruning and top-k."""

import datetime as dt

from payrisk.operators import payments, scoring
from payrisk.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trend_window_is_pushed_into_the_scan(spark, sf0001):
    tx = read_table(spark, sf0001, "transactions")
    plan = plan_of(payments.fraud_rate_trend(tx, dt.datetime(2025, 11, 1), 7))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan


def test_page_is_a_distributed_top_k(spark, sf0001):
    plan = plan_of(payments.list_transactions(read_table(spark, sf0001, "transactions"), 20, 0))
    assert "TakeOrderedAndProject" in plan


def test_velocity_scans_once(spark, sf0001):
    plan = plan_of(scoring.velocity_1h(read_table(spark, sf0001, "transactions")))
    assert plan.count("FileScan parquet") == 1
