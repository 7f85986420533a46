"""Fitted encoders, scalers and imputers for the card features.

Fitting reads small statistics (a vocabulary, means, a mode) into the
Spark driver; applying them is a column expression over every row.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.operators.cards import add_model_inputs
from payrisk.session import new_output_dir

FLOATS = (T.DoubleType, T.FloatType)
BROADCAST_VOCABULARY = 100_000


def vocabulary(fit: DataFrame, col: str) -> list[str]:
    """Distinct non-null values in code-point order."""
    return sorted(r[0] for r in fit.select(F.col(col).cast("string")).filter(F.col(col).isNotNull())
                  .distinct().collect())


def one_hot(col: Column, vocab: list[str]) -> Column:
    """Indicators for all but the first vocabulary value; unseen, null and
    the first value give all zeros."""
    return F.array(*[F.when(col == F.lit(v), 1.0).otherwise(0.0) for v in vocab[1:]]) if len(vocab) > 1 \
        else F.array().cast("array<double>")


def one_hot_encode(df: DataFrame, fit: DataFrame | None = None, col: str = "category") -> DataFrame:
    vocab = vocabulary(fit if fit is not None else df, col)
    return df.select("trans_num", col, one_hot(F.col(col), vocab).alias("encoded"),
                     F.array(*[F.lit(v) for v in vocab[1:]]).cast("array<string>").alias("vocabulary"))


def _valid(df: DataFrame, c: str) -> Column:
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x) if isinstance(df.schema[c].dataType, FLOATS) else x.isNotNull()


def mean_std(fit: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population std of each column over its non-null, non-NaN values."""
    aggs = []
    for c in cols:
        x = F.when(_valid(fit, c), F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = fit.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def scale(col: Column, mean: float | None, std: float | None) -> Column:
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(col.isNotNull(), F.lit(0.0))
    return (col - F.lit(mean)) / F.lit(std)


def standard_scale(df: DataFrame, cols: list[str], fit: DataFrame | None = None) -> DataFrame:
    """(x - mean) / population std with the fit rows' statistics; std 0
    scales to 0 and null or NaN stays null."""
    stats = mean_std(fit if fit is not None else df, cols)
    out = []
    for c in cols:
        x = F.when(_valid(df, c), F.col(c).cast("double"))
        out.append(scale(x, *stats[c]).alias(f"{c}_scaled"))
    return df.select("trans_num", *out)


def mode_of(fit: DataFrame, col: str) -> str | None:
    """Most frequent non-null value; ties go to the smallest."""
    g = fit.filter(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("v")).count()
    row = g.agg(F.min_by("v", F.struct((-F.col("count")).alias("k"), F.col("v"))).alias("m")).first()
    return row["m"] if row else None


def impute_mode(df: DataFrame, cols: list[str], fit: DataFrame | None = None) -> DataFrame:
    """Fill nulls with the fit rows' most frequent value."""
    fit = fit if fit is not None else df
    modes = {c: mode_of(fit, c) for c in cols}
    return df.select("trans_num", *[F.coalesce(F.col(c), F.lit(modes[c])).alias(c) for c in cols])


def numbered_vocabulary(fit: DataFrame, col: str) -> DataFrame:
    """``_v`` and ``_code``: the distinct non-null values, numbered from 0 in code-point order.

    Tasks sort and store a range of values each, and a value's number is its
    place in its range plus the sizes of the ranges before.
    """
    values = fit.select(F.col(col).cast("string").alias("_v")).filter("_v is not null").distinct()
    path = new_output_dir(fit.sparkSession, "vocabulary")
    # The id holds the task in its upper bits and the place in it in the lower 33.
    (values.repartitionByRange("_v").sortWithinPartitions("_v")
     .withColumn("_id", F.monotonically_increasing_id()).write.parquet(path))
    placed = fit.sparkSession.read.schema("_v string, _id bigint").parquet(path).withColumn("_range", F.shiftright("_id", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(starts, "_range").select("_v", (F.col("_start") + place).cast("int").alias("_code"))


def label_encode(df: DataFrame, cols: list[str], fit: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Alphabetical codes per column; unseen values take the mode's code and
    null takes 0.  Returns (codes, unseen counts per column).

    Vocabularies are joined, not inlined, so a column with many values
    (jobs, states) stays a broadcast-sized lookup table.
    """
    fit = fit if fit is not None else df
    out = df.select("trans_num", *cols)
    unseen_aggs = []
    for c in cols:
        lut = numbered_vocabulary(fit, c).withColumnRenamed("_code", f"_code_{c}")
        mode = lut.filter(F.col("_v") == F.lit(mode_of(fit, c))).first()
        mode_code = mode[f"_code_{c}"] if mode else 0
        # Broadcast only a vocabulary of known, small size; larger ones are joined by shuffle.
        lut = F.broadcast(lut) if lut.count() <= BROADCAST_VOCABULARY else lut
        out = out.join(lut, out[c] == lut["_v"], "left").drop("_v")
        out = out.withColumn(f"_unseen_{c}", F.col(c).isNotNull() & F.col(f"_code_{c}").isNull())
        out = out.withColumn(f"{c}_code", F.when(F.col(c).isNull(), 0)
                             .otherwise(F.coalesce(F.col(f"_code_{c}"), F.lit(mode_code))).cast("int"))
        unseen_aggs.append(F.count_if(F.col(f"_unseen_{c}")).alias(c))
    codes = out.select("trans_num", *[f"{c}_code" for c in cols])
    unseen = out.agg(*unseen_aggs)
    unseen = unseen.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                         F.col(c).cast("bigint").alias("unseen")) for c in cols]))
                           .alias("r")).select("r.*")
    return codes, unseen


FEATURE_NUMBERS = ["amt", "ccn_len", "distance_km", "age"]


@dataclass
class CardFeatureModel:
    """The fitted card feature transformation: the category mode and
    one-hot vocabulary, and the mean and population std of each number.
    ``features`` is the one-hot entries followed by the scaled numbers."""

    as_of: str
    mode: str | None
    vocab: list[str]
    means: dict[str, float | None] = field(default_factory=dict)
    stds: dict[str, float | None] = field(default_factory=dict)

    @classmethod
    def fit(cls, card: DataFrame, as_of: date) -> "CardFeatureModel":
        inputs = add_model_inputs(card, as_of)
        mode = mode_of(inputs, "category")
        filled = inputs.withColumn("category", F.coalesce(F.col("category"), F.lit(mode)))
        vocab = vocabulary(filled, "category")
        stats = mean_std(inputs, FEATURE_NUMBERS)
        return cls(as_of.isoformat(), mode, vocab, {c: s[0] for c, s in stats.items()},
                   {c: s[1] for c, s in stats.items()})

    def feature_names(self) -> list[str]:
        return [f"category_{v}" for v in self.vocab[1:]] + FEATURE_NUMBERS

    def transform(self, card: DataFrame, out: str = "features") -> DataFrame:
        inputs = add_model_inputs(card, date.fromisoformat(self.as_of))
        cat = F.coalesce(F.col("category"), F.lit(self.mode))
        nums = []
        for c in FEATURE_NUMBERS:
            x = F.when(_valid(inputs, c), F.col(c).cast("double"))
            m = self.means.get(c)
            filled = F.coalesce(x, F.lit(m if m is not None else 0.0))
            nums.append(scale(filled, m if m is not None else 0.0, self.stds.get(c)))
        onehot = one_hot(cat, self.vocab)
        return inputs.withColumn(out, F.concat(onehot, F.array(*nums)))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "CardFeatureModel":
        return cls(**json.loads(text))


def feature_transform(card: DataFrame, as_of: date, fit: DataFrame | None = None) -> DataFrame:
    model = CardFeatureModel.fit(fit if fit is not None else card, as_of)
    return model.transform(card).select("trans_num", "features")
