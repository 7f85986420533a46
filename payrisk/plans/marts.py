"""Daily marts, the nightly mart job and its compaction step."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import marts
from payrisk.session import new_output_dir, use_utc
from payrisk.sources.sinks import read_back, write_partitioned
from payrisk.sources.tables import read_table


def load_fact(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return marts.fact_rows(read_table(spark, folder, "transactions"),
                           read_table(spark, folder, "users"),
                           read_table(spark, folder, "merchants"))


def publish_mart(spark: SparkSession, mart: DataFrame, name: str, path: str | None = None,
                 day: date | None = None) -> DataFrame:
    """Write a mart partitioned by ``date`` and return the written table.

    A run for one ``day`` replaces that date, and a run for all days the
    whole table, so dates that have no rows any more end up empty."""
    path = path or new_output_dir(spark, name)
    write_partitioned(mart, path, ["date"], only={"date": day.isoformat()} if day else None, complete=day is None)
    return read_back(spark, path, mart)


def daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume, amounts, fraud figures and distinct users and merchants."""
    return publish_mart(spark, marts.daily_stats(load_fact(spark, folder)), "daily_stats")


def merchant_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    return publish_mart(spark, marts.merchant_daily_stats(load_fact(spark, folder)), "merchant_daily_stats")


def user_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    return publish_mart(spark, marts.user_daily_stats(load_fact(spark, folder)), "user_daily_stats")


def hourly_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return publish_mart(spark, marts.hourly_patterns(load_fact(spark, folder)), "hourly_patterns")


def suspicious_hours(spark: SparkSession, folder: str) -> DataFrame:
    return marts.suspicious_hours(marts.hourly_patterns(load_fact(spark, folder)))


def category_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    return marts.category_daily_stats(load_fact(spark, folder))


def approx_daily_uniques(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_daily_uniques(load_fact(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return marts.approx_amount_quantiles(read_table(spark, folder, "transactions"))


MARTS = {
    "daily_stats": marts.daily_stats,
    "merchant_daily_stats": marts.merchant_daily_stats,
    "user_daily_stats": marts.user_daily_stats,
    "hourly_patterns": marts.hourly_patterns,
}


def nightly_marts(spark: SparkSession, folder: str, day: date | None = None,
                  mart_root: str | None = None) -> DataFrame:
    """The nightly aggregation job.

    Builds the daily, merchant, user and hourly marts for ``day`` (every
    day when None), each written by date so a re-run replaces its dates;
    writes the suspicious hours found in the hourly mart; then compacts each
    mart into few sorted files at a new location.  Returns one row per
    output table with its location and row count.
    """
    import logging

    from payrisk.plans.etl import compact_table
    fact = load_fact(spark, folder)
    if day is not None:
        fact = fact.filter(F.to_date("created_at") == F.lit(day))
    root = mart_root or new_output_dir(spark, "marts")
    written = {}
    for name, build in MARTS.items():
        written[name] = publish_mart(spark, build(fact), name, f"{root}/{name}", day)
    suspicious = marts.suspicious_hours(written["hourly_patterns"])
    suspicious.write.mode("overwrite").parquet(f"{root}/suspicious_hours")
    n_susp = spark.read.parquet(f"{root}/suspicious_hours").count()
    logging.getLogger("payrisk.marts").info("suspicious hours: %d", n_susp)
    summary = []
    for name in MARTS:
        target = f"{root}/compacted/{name}"
        compact_table(spark, f"{root}/{name}", target, ["date"])
        summary.append((name, target, spark.read.parquet(target).count()))
    summary.append(("suspicious_hours", f"{root}/suspicious_hours", n_susp))
    return spark.createDataFrame(summary, "table_name string, location string, row_count bigint")
