"""Exploration tables over the card feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import profile
from payrisk.plans.cards import card_table
from payrisk.plans.common import DEFAULT_AS_OF_DATE


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_columns(card_table(spark, folder))


def missing_percent(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_percent(card_table(spark, folder))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_balance(card_table(spark, folder))


def feature_histograms(spark: SparkSession, folder: str, fraud_only: bool = True,
                       as_of: date = DEFAULT_AS_OF_DATE) -> DataFrame:
    return profile.feature_histograms(card_table(spark, folder), as_of, fraud_only)


def fraud_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return profile.fraud_by_hour(spark, card_table(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profile.correlation_matrix(card_table(spark, folder))


def category_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return profile.category_pareto(card_table(spark, folder))


def merchant_map_points(spark: SparkSession, folder: str) -> DataFrame:
    return profile.merchant_map_points(card_table(spark, folder))
