"""Exploration tables over the card feed: summaries, missing values,
balance, histograms, correlations, Pareto and map layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.timeparse import parse_card_time
from payrisk.operators.cards import add_model_inputs
from payrisk.operators.ranking import exact_quantiles
from payrisk.schemas import CARD_NUMERIC_COLUMNS

FLOAT_TYPES = (T.DoubleType, T.FloatType)


def _is_missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, FLOAT_TYPES):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def describe_columns(card: DataFrame, numeric: list[str] | None = None) -> DataFrame:
    """Per column: count, mean, sample std, min, quartiles (linear
    interpolation) and max for numbers; count, distinct values, most
    frequent value (ties to the smallest) and its frequency for text.  A
    column without any value has count 0."""
    numeric = [c for c in (numeric or CARD_NUMERIC_COLUMNS) if c in card.columns]
    text = [c for c in card.columns if c not in numeric]
    num_long = card.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in numeric])).alias("r")) \
        .select("r.*").filter(F.col("x").isNotNull() & ~F.isnan("x"))
    num = num_long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    quart = exact_quantiles(num_long, "column_name", "x", [0.25, 0.5, 0.75])
    num = num.join(quart, "column_name", "left")
    num = num.select("column_name", F.lit("numeric").alias("kind"), F.col("count").cast("bigint"), "mean",
                     F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                     F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
                     F.lit(None).cast("bigint").alias("distinct_count"), F.lit(None).cast("string").alias("top"),
                     F.lit(None).cast("bigint").alias("freq"))
    txt_long = card.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in text])).alias("r")) \
        .select("r.*").filter(F.col("v").isNotNull())
    per_value = txt_long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    txt = per_value.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("distinct_count"),
        F.min_by(F.struct("v", "n"), F.struct((-F.col("n")).alias("k"), F.col("v"))).alias("_top"))
    null_d = F.lit(None).cast("double")
    txt = txt.select("column_name", F.lit("text").alias("kind"), F.col("count").cast("bigint"),
                     null_d.alias("mean"), null_d.alias("std"), null_d.alias("min"), null_d.alias("q25"),
                     null_d.alias("q50"), null_d.alias("q75"), null_d.alias("max"),
                     F.col("distinct_count").cast("bigint"), F.col("_top.v").alias("top"),
                     F.col("_top.n").cast("bigint").alias("freq"))
    columns = card.sparkSession.createDataFrame(
        [(c, "numeric") for c in numeric] + [(c, "text") for c in text], "column_name string, kind string")
    found = num.unionByName(txt)
    rest = [c for c in found.columns if c not in ("column_name", "kind", "count", "distinct_count")]
    return columns.join(found.drop("kind"), "column_name", "left").select(
        "column_name", "kind", F.coalesce("count", F.lit(0).cast("bigint")).alias("count"), *rest,
        F.when(F.col("kind") == "text", F.coalesce("distinct_count", F.lit(0).cast("bigint"))).alias("distinct_count")
    ).select(found.columns)


def missing_percent(card: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN in float columns) and their percent."""
    agg = card.agg(F.count(F.lit(1)).alias("_n"),
                   *[F.count_if(_is_missing(card, c)).alias(f"m_{i}") for i, c in enumerate(card.columns)])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing"))
                               for i, c in enumerate(card.columns)]))
    return agg.select("_n", rows.alias("r")).select(
        "r.column_name", F.col("r.missing").cast("bigint").alias("missing"),
        F.when(F.col("_n") > 0, F.col("r.missing") * 100.0 / F.col("_n")).cast("double").alias("missing_percent"))


def class_balance(card: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Count and share of each label value."""
    g = card.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    return g.select(label, "count", (F.col("count") / F.sum("count").over(Window.partitionBy())).alias("share"))


HIST_FEATURES = ["age", "amt", "trans_hour", "distance_km", "ccn_len"]


def feature_histograms(card: DataFrame, as_of: date, fraud_only: bool = True, bins: int = 50) -> DataFrame:
    """Equal-width histograms of age, amount, hour, distance and card length."""
    df = card.filter(F.col("is_fraud") == 1) if fraud_only else card
    df = add_model_inputs(df, as_of).withColumn("trans_hour", F.hour(parse_card_time(F.col("trans_date_trans_time"))))
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in HIST_FEATURES])).alias("r")) \
        .select("r.*").filter(F.col("x").isNotNull() & ~F.isnan("x"))
    rng = long.groupBy("feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    j = long.join(F.broadcast(rng), "feature")
    b = F.when(F.col("hi") == F.col("lo"), 1).otherwise(
        F.least(F.lit(bins), F.floor((F.col("x") - F.col("lo")) / width) + 1)).cast("int")
    g = j.groupBy("feature", b.alias("bin"), "lo", "hi").agg(F.count(F.lit(1)).alias("count"))
    start = F.col("lo") + (F.col("bin") - 1) * width
    return g.select("feature", "bin", start.alias("bin_start"), (start + width).alias("bin_end"), "count")


def fraud_by_hour(spark: SparkSession, card: DataFrame) -> DataFrame:
    """Fraud count for each of the 24 hours of the day, zeros included."""
    t = parse_card_time(F.col("trans_date_trans_time"))
    counts = (card.filter(F.col("is_fraud") == 1).withColumn("hour", F.hour(t)).filter(F.col("hour").isNotNull())
              .groupBy("hour").agg(F.count(F.lit(1)).alias("fraud_count")))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(counts, "hour", "left").select(
        "hour", F.coalesce(F.col("fraud_count"), F.lit(0)).cast("bigint").alias("fraud_count"))


def correlation_matrix(card: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered column pair over the rows where
    both values are present; null when fewer than 2 rows or a side is
    constant.

    One scan: each row yields one (pair, x, y) record per column pair, and a
    ``groupBy`` over the pairs keeps only sums of centred values (x - mean,
    y - mean) and the pair's min and max.  Partial aggregation leaves one
    small row per pair and task before the shuffle.
    """
    cols = [c for c in (columns or CARD_NUMERIC_COLUMNS) if c in card.columns]
    clean = card.select(*[F.when(~_is_missing(card, c), F.col(c).cast("double")).alias(c) for c in cols])
    means = clean.agg(*[F.avg(c).alias(c) for c in cols]).first()
    centred = {c: F.col(c) - F.lit(means[c] if means[c] is not None else 0.0) for c in cols}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    items = [F.struct(F.lit(k).alias("p"), centred[a].alias("x"), centred[b].alias("y"))
             for k, (a, b) in enumerate(pairs)]
    long = (clean.select(F.explode(F.array(*items)).alias("r")).select("r.*")
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
    g = long.groupBy("p").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("y") * F.col("y")).alias("syy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.min("x").alias("minx"), F.max("x").alias("maxx"),
        F.min("y").alias("miny"), F.max("y").alias("maxy"))
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")
    vy = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    ok = (F.col("n") >= 2) & (F.col("maxx") > F.col("minx")) & (F.col("maxy") > F.col("miny")) & (vx > 0) & (vy > 0)
    corr = g.select("p", F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx * vy))))
                    .alias("corr"))
    names = card.sparkSession.createDataFrame(
        [(k, a, b) for k, (a, b) in enumerate(pairs)] + [(k, b, a) for k, (a, b) in enumerate(pairs) if a != b],
        "p int, col_a string, col_b string")
    return names.join(corr, "p", "left").select("col_a", "col_b", "corr")


def category_pareto(card: DataFrame) -> DataFrame:
    """Fraud count per category (as stored) with cumulative count and percent.

    The window runs over one row per category, after aggregation.
    """
    g = (card.filter((F.col("is_fraud") == 1) & F.col("category").isNotNull())
         .groupBy("category").agg(F.count(F.lit(1)).alias("fraud_count")))
    order = [F.col("fraud_count").desc(), F.col("category").asc()]
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("fraud_count").over(Window.partitionBy())
    return g.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "category",
                    "fraud_count", F.sum("fraud_count").over(w).alias("cumulative_count"),
                    total.alias("_total")) \
        .select("position", "category", "fraud_count", F.col("cumulative_count").cast("bigint"),
                (F.col("cumulative_count") * 100.0 / F.col("_total")).alias("cumulative_percent"))


def merchant_map_points(card: DataFrame) -> DataFrame:
    """Each located point with its merchant's transaction and fraud counts,
    its layer, and the map centre (mean of the located points)."""
    per = card.groupBy("merchant").agg(F.count(F.lit(1)).alias("merchant_transactions"),
                                       F.count_if(F.col("is_fraud") == 1).alias("merchant_frauds"))
    pts = card.filter(F.col("merch_lat").isNotNull() & F.col("merch_long").isNotNull())
    centre = pts.agg(F.avg("merch_lat").alias("a"), F.avg("merch_long").alias("b")).first()
    j = pts.join(per.withColumnRenamed("merchant", "_m"), pts["merchant"].eqNullSafe(F.col("_m")), "left")
    return j.select("trans_num", "merchant", "merch_lat", "merch_long",
                    F.col("merchant_transactions").cast("bigint"), F.col("merchant_frauds").cast("bigint"),
                    F.when(F.col("is_fraud") == 1, "fraud").otherwise("legitimate").alias("layer"),
                    F.lit(centre["a"]).cast("double").alias("center_lat"),
                    F.lit(centre["b"]).cast("double").alias("center_long"))
