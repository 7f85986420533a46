"""Exact running totals and ranks without a single global window.

A global cumulative sum or rank is naturally one sorted pass through one
task.  Here values are first cut into buckets at approximate quantiles
(per partition key), bucket totals give each bucket's offset (a table of
at most ``keys x buckets`` rows), and the exact running sum is finished by
a window inside each bucket.  The buckets only balance the work; results
are exact whatever the boundaries are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
# Rows one task may sort in a window; larger keys are cut into buckets.
ROWS_PER_TASK = 2_000_000


def buckets_needed(df: DataFrame, part: str, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Buckets per key so that no bucket exceeds ``rows_per_task`` rows
    (1 when every key fits); one count per key, a small driver-side list."""
    largest = df.groupBy(part).count().agg(F.max("count")).first()[0] or 0
    return max(1, -(-largest // rows_per_task))


def _bucket_bounds(df: DataFrame, part: str, order: str, buckets: int) -> DataFrame:
    fracs = [i / buckets for i in range(1, buckets)]
    return df.groupBy(part).agg(F.percentile_approx(order, fracs, 10000).alias("_bounds"))


def bucket_of(df: DataFrame, bounds: str, value: str, buckets: int, out: str = "_bk") -> DataFrame:
    """Add ``out``: how many of the sorted ``bounds`` lie below ``value``.

    A branch-free binary search, one projection per halving step, so it
    stays inside generated code (a lambda over the bounds would not).
    """
    df = df.withColumn(out, F.lit(0))
    step = 1
    while step * 2 < buckets:
        step *= 2
    while step >= 1:
        probe = F.try_element_at(F.col(bounds), (F.col(out) + step).cast("int"))
        df = df.withColumn(out, F.col(out) + F.when(probe < F.col(value), F.lit(step)).otherwise(F.lit(0)))
        step //= 2
    return df


def running_totals(df: DataFrame, part: str, order: str, sum_cols: list[str],
                   buckets: int | None = None) -> DataFrame:
    """For rows with distinct (``part``, ``order``) values, add ``cum_<c>``:
    the sum of ``c`` over rows of the same ``part`` with ``order`` less than
    or equal to this row's, for each ``c`` in ``sum_cols``.

    ``buckets`` defaults to what the largest key needs; with one bucket the
    running sum is a plain window per key.
    """
    buckets = buckets or buckets_needed(df, part)
    if buckets == 1:
        w = Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        out = df
        for c in sum_cols:
            out = out.withColumn(f"cum_{c}", F.sum(c).over(w))
        return out
    bounds = _bucket_bounds(df, part, order, buckets)
    b = bucket_of(df.join(F.broadcast(bounds), part), "_bounds", order, buckets).drop("_bounds")
    tot = b.groupBy(part, "_bk").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_off = Window.partitionBy(part).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    off = tot.select(part, "_bk", *[F.coalesce(F.sum(f"_t_{c}").over(w_off), F.lit(0)).alias(f"_o_{c}")
                                    for c in sum_cols])
    w_in = Window.partitionBy(part, "_bk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = b.join(off, [part, "_bk"])
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.sum(c).over(w_in) + F.col(f"_o_{c}"))
    return out.drop("_bk", *[f"_o_{c}" for c in sum_cols])


def rank_within(df: DataFrame, part: str, order: str, tie: str,
                buckets: int | None = None) -> DataFrame:
    """Add ``_rank``: the exact 0-based rank of each row within ``part`` by
    (``order``, ``tie``).  ``order`` should be spread (a hash works well).
    ``buckets`` defaults to what the largest key needs."""
    buckets = buckets or buckets_needed(df, part)
    if buckets == 1:
        return df.withColumn("_rank", (F.row_number().over(Window.partitionBy(part).orderBy(order, tie)) - 1)
                             .cast("bigint"))
    bounds = _bucket_bounds(df, part, order, buckets)
    b = bucket_of(df.join(F.broadcast(bounds), part), "_bounds", order, buckets).drop("_bounds")
    tot = b.groupBy(part, "_bk").agg(F.count(F.lit(1)).alias("_t"))
    w_off = Window.partitionBy(part).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    off = tot.select(part, "_bk", F.coalesce(F.sum("_t").over(w_off), F.lit(0)).alias("_o"))
    w_in = Window.partitionBy(part, "_bk").orderBy(order, tie)
    return (b.join(F.broadcast(off), [part, "_bk"])
            .withColumn("_rank", (F.row_number().over(w_in) - 1 + F.col("_o")).cast("bigint"))
            .drop("_bk", "_o"))


def exact_quantiles(values: DataFrame, part: str, value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles per ``part`` by linear interpolation at rank
    ``(n - 1) x p`` of the sorted non-null values (one output column
    ``q<i>`` per probability).

    Values are counted per distinct value, running totals give each value's
    rank range, and the values at the two ranks around each target are
    picked by an equi-join on ``part`` with the small table of targets: no
    task ever holds all values of a part.
    """
    counts = values.groupBy(part, value).agg(F.count(F.lit(1)).alias("_k"))
    ranked = running_totals(counts, part, value, ["_k"])
    n = counts.groupBy(part).agg(F.sum("_k").alias("_n"))
    targets = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(p)
        targets.append(F.struct(F.lit(i).alias("_i"), F.floor(pos).cast("bigint").alias("_lo"),
                                (pos - F.floor(pos)).alias("_frac")))
    t = n.select(part, "_n", F.explode(F.array(*targets)).alias("t")).select(part, "_n", "t.*")
    t = t.withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
    first = F.col("cum__k") - F.col("_k")
    j = ranked.join(F.broadcast(t), part)
    at_lo = (first <= F.col("_lo")) & (F.col("_lo") < F.col("cum__k"))
    at_hi = (first <= F.col("_hi")) & (F.col("_hi") < F.col("cum__k"))
    picked = j.filter(at_lo | at_hi).groupBy(part, "_i", "_frac").agg(
        F.max(F.when(at_lo, F.col(value))).alias("_vlo"), F.max(F.when(at_hi, F.col(value))).alias("_vhi"))
    q = picked.select(part, "_i", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("_q"))
    return q.groupBy(part).pivot("_i", list(range(len(probs)))).agg(F.first("_q")) \
        .select(part, *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])
