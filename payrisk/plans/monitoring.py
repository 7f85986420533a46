"""Monitoring jobs: period profiles, drift, performance and text descriptors."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.timeparse import utc_literal
from payrisk.operators import evaluation, monitoring
from payrisk.plans.cards import card_table
from payrisk.plans.common import DEFAULT_CUT
from payrisk.session import new_output_dir, use_utc
from payrisk.sources.tables import read_table


def data_quality_profile(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    return monitoring.data_quality_profile(card_table(spark, folder), cut)


def drift_ks(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    return monitoring.drift_ks(card_table(spark, folder), cut)


def drift_psi(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    return monitoring.drift_psi(card_table(spark, folder), cut)


def stored_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with a stored verdict and score: ``label`` from the fraud
    flag and ``prediction`` from the stored score at the 70 threshold."""
    use_utc(spark)
    tx = read_table(spark, folder, "transactions")
    return (tx.filter(F.col("is_fraud").isNotNull() & F.col("fraud_score").isNotNull())
            .withColumn("label", F.when(F.col("is_fraud"), 1).otherwise(0))
            .withColumn("prediction", F.when(F.col("fraud_score") >= 70, 1).otherwise(0)))


def performance_report(spark: SparkSession, folder: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Accuracy, precision, recall and F1 of the stored verdicts, reference period against current."""
    df = stored_verdicts(spark, folder).filter(F.col("created_at").isNotNull())
    df = df.withColumn("dataset", F.when(F.col("created_at") < utc_literal(cut), "reference").otherwise("current"))
    return evaluation.performance_by_group(df, "dataset")


def text_descriptors(spark: SparkSession, folder: str, positive=None, negative=None, refusal=None,
                     out_dir: str | None = None) -> DataFrame:
    """Descriptors per assistant answer, with a summary written alongside."""
    out_dir = out_dir or new_output_dir(spark, "text_descriptors")
    d = monitoring.text_descriptors(read_table(spark, folder, "conversations"), positive, negative, refusal)
    d.write.mode("overwrite").parquet(f"{out_dir}/descriptors")
    stored = spark.read.schema(d.schema).parquet(f"{out_dir}/descriptors")
    monitoring.text_summary(stored).write.mode("overwrite").parquet(f"{out_dir}/summary")
    return stored
