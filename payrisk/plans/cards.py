"""Card-feed feature jobs, the daily dashboard, and loads into the card store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import cards
from payrisk.plans.common import DEFAULT_AS_OF_DATE
from payrisk.session import new_output_dir, use_utc
from payrisk.sources.sinks import append_new_by_key
from payrisk.sources.tables import read_table

CARD_KEEP = ["trans_num", "trans_date_trans_time", "cc_num", "merchant", "category", "amt", "is_fraud"]


def card_table(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "card_transactions")


def coerce_types(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Cast the card columns; row and fraud totals before and after the cast
    are written as a report and must agree."""
    out_dir = out_dir or new_output_dir(spark, "coerce_types")
    raw = card_table(spark, folder)
    cast = cards.coerce_types(raw)
    before = raw.agg(*cards.fraud_totals(raw)).withColumn("stage", F.lit("before"))
    after = cast.agg(*cards.fraud_totals(cast)).withColumn("stage", F.lit("after"))
    before.unionByName(after).write.mode("overwrite").parquet(f"{out_dir}/totals")
    totals = {r["stage"]: (r["rows"], r["frauds"]) for r in spark.read.parquet(f"{out_dir}/totals").collect()}
    if totals["before"] != totals["after"]:
        raise ValueError(f"casting changed the row or fraud totals: {totals}")
    return cast.select("trans_num", "trans_date_trans_time", "dob", "amt", "lat", "long", "merch_lat",
                       "merch_long", "zip", "city_pop", "is_fraud", "unix_time", "cc_num", "category")


def haversine_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance in km between each cardholder's home and the merchant."""
    return cards.haversine_distance(card_table(spark, folder))


def planar_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Flat-earth home-to-merchant distance at 111.12 km per degree, with a literal variant for comparison."""
    return cards.planar_distance(card_table(spark, folder))


def customer_age(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Cardholder age in whole years at ``as_of`` and the calendar-year variant."""
    return cards.customer_age(card_table(spark, folder), as_of)


def time_features(spark: SparkSession, folder: str) -> DataFrame:
    return cards.time_features(card_table(spark, folder))


def card_features(spark: SparkSession, folder: str) -> DataFrame:
    """Card-number length and six-digit issuer prefix of each card transaction."""
    return cards.card_features(card_table(spark, folder))


def preprocess_cards(spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF_DATE) -> DataFrame:
    return cards.preprocess_cards(card_table(spark, folder), as_of)


def previous_day(spark: SparkSession, folder: str, today: date = DEFAULT_AS_OF_DATE) -> DataFrame:
    return cards.previous_day(card_table(spark, folder), today)


def previous_day_kpis(spark: SparkSession, folder: str, today: date = DEFAULT_AS_OF_DATE) -> DataFrame:
    return cards.previous_day_kpis(cards.previous_day(card_table(spark, folder), today))


def load_card_history(spark: SparkSession, folder: str, store: str | None = None,
                      rows_per_file: int = 100_000) -> DataFrame:
    """Append the card file to the card store in batches (files of at most
    ``rows_per_file`` rows) and return the appended rows."""
    store = store or new_output_dir(spark, "card_store") + "/cards"
    shaped = cards.load_card_history(card_table(spark, folder))
    shaped.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(store)
    return spark.read.schema(shaped.schema).parquet(store)


def with_table_order(df: DataFrame) -> DataFrame:
    """Add the file path and row position of each row of a file scan."""
    return df.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})


def insert_new_only(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Append the first row of each new transaction number to the card store;
    repeats in the batch and numbers already stored are skipped."""
    store = store or new_output_dir(spark, "card_store") + "/cards"
    batch = with_table_order(card_table(spark, folder))
    rows = cards.insert_new_only(batch, None, ["_file", "_row"], CARD_KEEP)
    return append_new_by_key(spark, rows, store, ["trans_num"], store + "_staging")
