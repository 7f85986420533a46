"""Evaluation tables over the stored verdicts of the payment service."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import evaluation
from payrisk.plans.monitoring import stored_verdicts

COMPARE_SPLIT_AT = datetime(2025, 10, 17, 0, 0, 0)


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.classification_metrics(stored_verdicts(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_matrix(stored_verdicts(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_curve(stored_verdicts(spark, folder), "label", "fraud_score")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_auc(stored_verdicts(spark, folder), "label", "fraud_score")


def compare_models(spark: SparkSession, folder: str, split_at: datetime = COMPARE_SPLIT_AT) -> DataFrame:
    """Compare score-threshold classifiers (50, 70, 90) on a time split."""
    df = stored_verdicts(spark, folder).filter(F.col("created_at").isNotNull())
    df = df.withColumn("split", F.when(F.col("created_at") < F.lit(split_at), "train").otherwise("test"))
    models = []
    for t in (50, 70, 90):
        df = df.withColumn(f"score_{t}", F.when(F.col("fraud_score") >= t, 1).otherwise(0))
        models.append(f"score_{t}")
    return evaluation.compare_models(df, models)
