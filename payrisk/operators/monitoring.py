"""Monitoring of the card feed: period profiles, drift tests and text
descriptors of assistant answers."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.timeparse import utc_literal
from payrisk.functions.timeparse import parse_card_time
from payrisk.operators.ranking import running_totals

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.DecimalType)


def with_period(card: DataFrame, cut: datetime) -> DataFrame:
    """Tag rows 'ref' (parsed time before ``cut``) or 'cur' (at or after);
    rows whose time does not parse are dropped."""
    t = parse_card_time(F.col("trans_date_trans_time"))
    return (card.withColumn("_side", F.when(t < utc_literal(cut), "ref").when(t >= utc_literal(cut), "cur"))
            .filter(F.col("_side").isNotNull()))


def data_quality_profile(card: DataFrame, cut: datetime) -> DataFrame:
    """Rows, missing percent, mean (numbers) and distinct values per column
    for the reference and current periods, side by side."""
    df = with_period(card, cut)
    cols = card.columns
    items = []
    for c in cols:
        dt = card.schema[c].dataType
        is_float = isinstance(dt, (T.DoubleType, T.FloatType))
        is_num = isinstance(dt, NUMERIC_TYPES)
        missing = F.col(c).isNull() | (F.isnan(F.col(c)) if is_float else F.lit(False))
        num = F.when(~missing, F.col(c).cast("double")) if is_num else F.lit(None).cast("double")
        items.append(F.struct(F.lit(c).alias("column_name"), missing.alias("miss"), num.alias("x"),
                              F.when(~missing, F.col(c).cast("string")).alias("v")))
    long = df.select("_side", F.explode(F.array(*items)).alias("r")).select("_side", "r.*")
    per_value = long.groupBy("_side", "column_name", "v").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("miss").alias("m"), F.sum("x").alias("sx"),
        F.count("x").alias("nx"))
    side = per_value.groupBy("column_name").agg(*[
        e for s in ("ref", "cur") for e in (
            F.sum(F.when(F.col("_side") == s, F.col("n"))).alias(f"{s}_rows"),
            F.sum(F.when(F.col("_side") == s, F.col("m"))).alias(f"{s}_m"),
            F.sum(F.when(F.col("_side") == s, F.col("sx"))).alias(f"{s}_sx"),
            F.sum(F.when(F.col("_side") == s, F.col("nx"))).alias(f"{s}_nx"),
            F.count_if((F.col("_side") == s) & F.col("v").isNotNull()).alias(f"{s}_distinct"))])
    return side.select(
        "column_name",
        *[F.coalesce(F.col(f"{s}_rows"), F.lit(0)).cast("bigint").alias(f"{s}_rows") for s in ("ref", "cur")],
        *[F.when(F.col(f"{s}_rows") > 0, F.col(f"{s}_m") * 100.0 / F.col(f"{s}_rows")).alias(f"{s}_missing_percent")
          for s in ("ref", "cur")],
        *[F.when(F.col(f"{s}_nx") > 0, F.col(f"{s}_sx") / F.col(f"{s}_nx")).alias(f"{s}_mean") for s in ("ref", "cur")],
        *[F.col(f"{s}_distinct").cast("bigint").alias(f"{s}_distinct") for s in ("ref", "cur")])


KS_COLUMNS = ["amt", "lat", "long", "city_pop", "merch_lat", "merch_long"]


def _ks_pvalue(x: Column, terms: int = 200) -> Column:
    """Kolmogorov distribution tail Q(x) = 2 sum (-1)^(k-1) exp(-2 k^2 x^2)."""
    s = F.aggregate(F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
                    lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * x * x))
    q = F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2.0 * s))
    return F.when(x < 0.1, F.lit(1.0)).otherwise(q)


def drift_ks(card: DataFrame, cut: datetime, columns: list[str] | None = None) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test per numeric column, reference
    period against current; exact statistic from running totals."""
    cols = columns or KS_COLUMNS
    df = with_period(card, cut)
    long = df.select("_side", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols])).alias("r")) \
        .select("_side", "r.*").filter(F.col("x").isNotNull() & ~F.isnan("x"))
    counts = long.groupBy("column_name", "x").agg(F.count_if(F.col("_side") == "ref").alias("r"),
                                                  F.count_if(F.col("_side") == "cur").alias("c"))
    tot = counts.groupBy("column_name").agg(F.sum("r").alias("n"), F.sum("c").alias("m"))
    cum = running_totals(counts, "column_name", "x", ["r", "c"]).join(F.broadcast(tot), "column_name")
    d = cum.groupBy("column_name", "n", "m").agg(F.max(F.abs(
        F.try_divide(F.col("cum_r"), F.col("n")) - F.try_divide(F.col("cum_c"), F.col("m")))).alias("D"))
    names = card.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    j = names.join(d, "column_name", "left")
    both = (F.coalesce(F.col("n"), F.lit(0)) > 0) & (F.coalesce(F.col("m"), F.lit(0)) > 0)
    stat = F.when(both, F.col("D"))
    en = F.sqrt(F.col("n") * F.col("m") / (F.col("n") + F.col("m")))
    p = F.when(both, F.when(F.col("D") == 0, F.lit(1.0)).otherwise(_ks_pvalue(en * F.col("D"))))
    return j.select("column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_ref"),
                    F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("n_cur"),
                    stat.alias("statistic"), p.alias("p_value"), (p < 0.05).alias("drift"))


PSI_COLUMNS = ["category", "gender", "state"]


def drift_psi(card: DataFrame, cut: datetime, columns: list[str] | None = None, floor: float = 0.0001,
              threshold: float = 0.1) -> DataFrame:
    """Population stability index per categorical column."""
    cols = columns or PSI_COLUMNS
    df = with_period(card, cut)
    long = df.select("_side", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols])).alias("r")) \
        .select("_side", "r.*").filter(F.col("v").isNotNull())
    counts = long.groupBy("column_name", "v").agg(F.count_if(F.col("_side") == "ref").alias("n_r"),
                                                  F.count_if(F.col("_side") == "cur").alias("n_c"))
    tot = counts.groupBy("column_name").agg(F.sum("n_r").alias("tot_r"), F.sum("n_c").alias("tot_c"))
    j = counts.join(F.broadcast(tot), "column_name")
    rs = F.greatest(F.try_divide(F.col("n_r"), F.col("tot_r")), F.lit(floor))
    cs = F.greatest(F.try_divide(F.col("n_c"), F.col("tot_c")), F.lit(floor))
    g = j.groupBy("column_name", "tot_r", "tot_c").agg(F.sum((cs - rs) * F.log(cs / rs)).alias("psi"))
    names = card.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(g, "column_name", "left")
    psi = F.when((F.col("tot_r") > 0) & (F.col("tot_c") > 0), F.col("psi"))
    return out.select("column_name", psi.alias("psi"), (psi >= threshold).alias("drift"))


POSITIVE_WORDS = ["good", "great", "excellent", "helpful", "thanks"]
NEGATIVE_WORDS = ["bad", "poor", "wrong", "error", "fail"]
REFUSAL_PHRASES = ["sorry", "apologize", "cannot", "unable"]
WORD_PATTERN = r"[\p{L}\p{N}]+"


def _phrase_words(phrase: str) -> str:
    return " ".join(w.lower() for w in re.findall(r"[^\W_]+", phrase))


def text_descriptors(conversations: DataFrame, positive: list[str] | None = None,
                     negative: list[str] | None = None, refusal: list[str] | None = None) -> DataFrame:
    """Per assistant answer: length, word count, lexicon sentiment and a
    refusal flag; words are maximal runs of letters or digits, lower-cased."""
    pos = [w.lower() for w in (positive or POSITIVE_WORDS)]
    neg = [w.lower() for w in (negative or NEGATIVE_WORDS)]
    phrases = [p for p in (_phrase_words(p) for p in (refusal or REFUSAL_PHRASES)) if p]
    df = conversations.filter(F.col("role") == "assistant")
    # Lower case can add marks that aren't letters, so words are cut first.
    words = F.transform(F.regexp_extract_all(F.col("text"), F.lit(WORD_PATTERN), F.lit(0)), F.lower)
    df = df.withColumn("_w", F.when(F.col("text").isNotNull(), words))
    joined = F.concat(F.lit(" "), F.array_join("_w", " "), F.lit(" "))
    refuse = F.lit(False)
    for p in phrases:
        refuse = refuse | joined.contains(f" {p} ")
    return df.select(
        "conv_id", "turn", F.length("text").cast("int").alias("length"), F.size("_w").cast("int").alias("words"),
        (F.size(F.filter("_w", lambda w: w.isin(pos))) - F.size(F.filter("_w", lambda w: w.isin(neg))))
        .cast("int").alias("sentiment"),
        F.when(F.col("text").isNotNull(), refuse).alias("refusal"))


def text_summary(descriptors: DataFrame) -> DataFrame:
    """Answers, mean length and refusals of a descriptor table."""
    return descriptors.agg(F.count(F.lit(1)).alias("answers"), F.avg("length").alias("mean_length"),
                           F.count_if("refusal").alias("refusals"))
