"""Quality logs of the model test suite: shaping, run totals and dashboards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.timeparse import utc_literal


def classify_test_logs(test_logs: DataFrame) -> DataFrame:
    """Category and gate from the path (case-sensitive), whole milliseconds,
    and the error text of failures cut to 500 characters."""
    f = F.col("test_file")
    cat = F.when(f.contains("unit"), "unit").when(f.contains("integration"), "integration").otherwise("other")
    gate = F.when(f.contains("unit"), 1).when(f.contains("integration"), 2)
    return test_logs.select(
        "run_id", "test_name", "test_file", "status", cat.alias("test_category"),
        gate.cast("int").alias("test_gate"),
        F.floor(F.col("duration_s") * 1000).cast("bigint").alias("duration_ms"),
        F.when(F.col("status") == "failed", F.substring("error_message", 1, 500)).alias("error_message"),
        "created_at")


def test_run_totals(test_runs: DataFrame, test_logs: DataFrame) -> DataFrame:
    """Per run: total, passed, failed and skipped results; 0 without logs."""
    s = F.col("status")
    per = test_logs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_tests"),
        F.count_if(s == "passed").alias("passed_tests"),
        F.count_if(s == "failed").alias("failed_tests"),
        F.count_if(s == "skipped").alias("skipped_tests"))
    j = test_runs.select("run_id").join(per, "run_id", "left")
    return j.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ["total_tests", "passed_tests", "failed_tests", "skipped_tests"]])


def test_kpis(test_logs: DataFrame, as_of: datetime) -> DataFrame:
    """Last 24 hours: results, passed, success rate and mean duration (0 when empty)."""
    df = test_logs.filter(F.col("created_at") >= utc_literal(as_of) - F.expr("INTERVAL 24 HOURS"))
    g = df.agg(F.count(F.lit(1)).alias("total"),
               F.count_if(F.col("status") == "passed").alias("passed"),
               F.avg(F.floor(F.col("duration_s") * 1000)).alias("_avg"))
    return g.select("total", "passed",
                    F.when(F.col("total") > 0, F.col("passed") * 100.0 / F.col("total")).otherwise(0.0)
                    .cast("double").alias("success_rate"),
                    F.coalesce(F.col("_avg"), F.lit(0.0)).cast("double").alias("avg_duration_ms"))


def accuracy_trend(test_logs: DataFrame, as_of: datetime, days: int = 30, floor: float = 0.92) -> DataFrame:
    """Daily mean accuracy recorded by the accuracy test against the floor."""
    df = test_logs.filter((F.col("test_name") == "test_model_accuracy_threshold")
                          & (F.col("created_at") >= utc_literal(as_of) - F.expr(f"INTERVAL {days * 24} HOURS")))
    g = df.groupBy(F.to_date("created_at").alias("date")).agg(F.avg("model_accuracy").alias("accuracy"))
    return g.select("date", F.col("accuracy").cast("double"), (F.col("accuracy") < floor).alias("below_floor"))


def recent_failures(test_logs: DataFrame, limit: int = 10) -> DataFrame:
    """The latest failed results (status exactly 'failed'), newest first."""
    order = [F.col("created_at").desc(), F.col("run_id").asc(), F.col("test_name").asc()]
    top = test_logs.filter(F.col("status") == "failed").orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("position", "test_name", "error_message", "created_at", "git_commit_hash")
