"""The morning data-quality run and the schema constraint audit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import quality
from payrisk.plans.common import DEFAULT_AS_OF
from payrisk.session import new_output_dir, use_utc
from payrisk.sources.tables import read_table


class DataQualityError(RuntimeError):
    """Raised when an error-severity check has violations."""


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def dq_report(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF,
              out_dir: str | None = None) -> DataFrame:
    """Run every check over the full tables and write the report rows."""
    out_dir = out_dir or new_output_dir(spark, "dq_report")
    rep = quality.dq_report(_t(spark, folder, "transactions"), _t(spark, folder, "users"),
                            _t(spark, folder, "merchants"), _t(spark, folder, "fraud_events"), as_of)
    rep.write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.schema(rep.schema).parquet(f"{out_dir}/report")


def run_quality_checks(spark: SparkSession, folder: str, as_of: datetime | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """The scheduled run: ``as_of`` defaults to now; writes the report and
    raises :class:`DataQualityError` when an error check failed (warnings
    never fail the run)."""
    from datetime import timezone
    as_of = as_of or datetime.now(timezone.utc).replace(tzinfo=None)
    rep = dq_report(spark, folder, as_of, out_dir)
    failed = quality.failed_errors(rep).collect()
    if failed:
        names = ", ".join(f"{r['check_name']}({r['target']})={r['violations']}" for r in failed)
        raise DataQualityError(f"data-quality errors: {names}")
    return rep


def dq_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Null checks on the required payment, user and merchant columns."""
    return quality.dq_nulls(*[_t(spark, folder, n) for n in ("transactions", "users", "merchants")])


def dq_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Domain checks: positive amounts, score range, currency and status lists."""
    return quality.dq_domains(_t(spark, folder, "transactions"))


def dq_references(spark: SparkSession, folder: str) -> DataFrame:
    """Referential checks: payments without user or merchant, events without payment."""
    return quality.dq_references(*[_t(spark, folder, n) for n in ("transactions", "users", "merchants", "fraud_events")])


def dq_business_rules(spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Business-rule warnings: low-score frauds, succeeded frauds, 30-day fraud rate."""
    return quality.dq_business_rules(_t(spark, folder, "transactions"), as_of)


def dq_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_constraints(*[_t(spark, folder, n) for n in
                                    ("users", "merchants", "transactions", "fraud_events", "refunds")])


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reconcile_counts(_t(spark, folder, "transactions"), _t(spark, folder, "users"),
                                    _t(spark, folder, "merchants"))
