"""Test-suite quality logs: shaping, run totals and dashboard figures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import testlogs
from payrisk.plans.common import DEFAULT_AS_OF
from payrisk.session import new_output_dir, use_utc
from payrisk.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def classify_test_logs(spark: SparkSession, folder: str, log_table: str | None = None) -> DataFrame:
    """Shape raw results and append them to the test log table."""
    log_table = log_table or new_output_dir(spark, "test_logs") + "/logs"
    shaped = testlogs.classify_test_logs(_t(spark, folder, "test_logs"))
    shaped.write.mode("append").parquet(log_table)
    return shaped


def test_run_totals(spark: SparkSession, folder: str, runs_table: str | None = None) -> DataFrame:
    """Count each run's results and store the runs with their totals."""
    runs_table = runs_table or new_output_dir(spark, "test_runs") + "/runs"
    runs = _t(spark, folder, "test_runs")
    totals = testlogs.test_run_totals(runs, _t(spark, folder, "test_logs"))
    runs.join(totals, "run_id", "left").write.mode("overwrite").parquet(runs_table)
    return totals


def test_kpis(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return testlogs.test_kpis(_t(spark, folder, "test_logs"), as_of)


def accuracy_trend(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return testlogs.accuracy_trend(_t(spark, folder, "test_logs"), as_of)


def recent_failures(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return testlogs.recent_failures(_t(spark, folder, "test_logs"), limit)
