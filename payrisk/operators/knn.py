"""Exact k-nearest-neighbour imputation with a missing-aware distance.

The distance between rows a and b over the p of n features that both have is
``sqrt(n / p x sum of squared differences)``, so it is never less than their
difference in one shared feature.  Rows are cut into bands of that feature.
An incomplete row first looks at part of its own band; the k-th best distance
found there rules out all bands that lie farther away, and the others are
searched in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.session import new_output_dir

KNN_FEATURES = ["amt", "lat", "long", "city_pop", "zip"]

#: Rows of one kind that a task compares at once, and the most bands of a feature (their limits go to every task).
BLOCK_ROWS, MOST_BANDS = 4096, 1024

CELL = ["lead", "whole", "band", "block"]
FOUND = "_rid string, feature int, distance double, donor string, value double"


def _numbers(column) -> np.ndarray:
    """A column of lists of one length as a table; missing values are NaN."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest(queries: pa.Table, donors: pa.Table, k: int) -> pa.Table:
    """The k nearest donors of each query for each feature that it misses, no farther than its ``reach``."""
    donors = donors.sort_by("_rid")  # equal distances go by table order
    have, names, lead = _numbers(donors["x"]), donors["_rid"].to_numpy(), donors["lead"][0].as_py()
    wanted, ids, reach = _numbers(queries["x"]), queries["_rid"].to_numpy(), queries["reach"].to_numpy()
    has, n = ~np.isnan(have), have.shape[1]
    found = []
    for x, own, limit in zip(wanted, ids, reach):
        shared = has & ~np.isnan(x)
        count = shared.sum(1)
        distance = np.sqrt(n / np.maximum(count, 1) * np.where(shared, (have - x) ** 2, 0).sum(1))
        # A pair that shares several features meets in the bands of the first one only.
        fits = (shared.argmax(1) == lead) & (count > 0) & (distance <= limit) & (names != own)
        for feature in np.flatnonzero(np.isnan(x)):
            at = np.flatnonzero(fits & has[:, feature])
            at = at[np.argsort(distance[at], kind="stable")[:k]]
            found.append((np.full(len(at), own, object), np.full(len(at), feature), distance[at], names[at], have[at, feature]))
    columns = [np.concatenate(c) for c in zip(*found)]
    types = (pa.string(), pa.int32(), pa.float64(), pa.string(), pa.float64())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["_rid", "feature", "distance", "donor", "value"])


def _compared(queries: DataFrame, donors: DataFrame, k: int) -> DataFrame:
    """Compare queries with the donors of their cells; a cell with many queries is shared out to several tasks."""
    parts = queries.groupBy(*CELL).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    queries = queries.join(parts, CELL).withColumn("part", F.pmod(F.xxhash64("_rid"), "parts").cast("int")).drop("parts")
    donors = donors.join(parts, CELL).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    empty = pa.table({"_rid": pa.array([], pa.string()), "feature": pa.array([], pa.int32()), "distance": pa.array([], pa.float64()),
                      "donor": pa.array([], pa.string()), "value": pa.array([], pa.float64())})

    def run(some, others):
        return _nearest(some, others, k) if len(some) and len(others) else empty

    return queries.groupBy(*CELL, "part").cogroup(donors.groupBy(*CELL, "part")).applyInArrow(run, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("_rid", "feature").orderBy("distance", "donor")
    return found.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= k)


def impute_knn(card: DataFrame, features: list[str] | None = None, k: int = 5) -> DataFrame:
    """One row per (row, missing feature): the mean of its ``k`` nearest
    donors that have the feature (ties by table order); fewer donors give
    the mean of all.  Donors that share no feature with the row come last,
    and a row with no other donors gets the mean over all rows that have the
    feature.  ``card`` must carry ``_rid`` (table order).

    Work grows with the incomplete rows times the rows of near bands.  Rows
    that all have the same value lie in one band and are compared in blocks.
    """
    names = features or KNN_FEATURES
    number = [F.col(c).cast("double") for c in names]
    values = [F.when(~F.isnan(x), x) for x in number]
    stats = card.agg(F.count("*"), *[F.avg(v) for v in values], *[F.stddev_pop(v) for v in values]).first()
    total, means, spread = stats[0], stats[1:1 + len(names)], stats[1 + len(names):]
    # The feature that varies most leads, as its bands rule out most.
    order = sorted(range(len(names)), key=lambda i: -(spread[i] or 0))
    names, means, values = ([list_[i] for i in order] for list_ in (names, means, values))
    out = new_output_dir(card.sparkSession, "knn")
    card.select("trans_num", "_rid", F.array(*[F.coalesce(v, F.lit(float("nan"))) for v in values]).alias("x")
                ).write.parquet(f"{out}/rows")
    rows = card.sparkSession.read.parquet(f"{out}/rows")

    bands = min(MOST_BANDS, total // BLOCK_ROWS + 1)
    shares = [i / bands for i in range(1, bands)] or [0.5]
    limits = card.agg(*[F.percentile_approx(v, shares, 10 * bands) for v in values]).first()
    limits = [np.unique(v or []) for v in limits]

    def place(batches):
        """A row for each feature of a row, the ``lead``, with the band of its value."""
        for batch in batches:
            x = _numbers(batch.column(1))
            has = ~np.isnan(x)
            row, lead = np.nonzero(has)
            band = np.zeros(len(row), np.int32)
            for i, edges in enumerate(limits):
                band[lead == i] = np.searchsorted(edges, x[row[lead == i], i])
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(row)) for c in batch.columns), pa.array(lead, pa.int32()), pa.array(has.all(1)[row]),
                 pa.array(band)], ["_rid", "x", "lead", "whole", "band"])

    placed = rows.select("_rid", "x").mapInArrow(place, "_rid string, x array<double>, lead int, whole boolean, band int")
    placed.write.parquet(f"{out}/placed")
    placed = card.sparkSession.read.parquet(f"{out}/placed")
    sizes = placed.groupBy("lead", "whole", "band").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    sizes = F.broadcast(sizes)  # at most 2 x features x bands rows
    donors = card.sparkSession.read.parquet(f"{out}/placed")  # read anew, as it is joined with rows of the same table
    donors = donors.join(sizes, ["lead", "whole", "band"]).withColumn("block", F.pmod(F.xxhash64("_rid"), "blocks").cast("int"))
    donors = donors.select("_rid", "x", *CELL)

    incomplete = rows.filter(F.exists("x", F.isnan)).select("_rid", "x")
    leads = placed.filter("not whole").select("_rid", "x", "lead", "band")
    first = leads.groupBy("_rid").agg(F.min(F.struct("lead", "band", "x")).alias("first")).select("_rid", "first.*")
    start = first.withColumns({"whole": F.lit(True), "block": F.lit(0), "reach": F.lit(float("inf"))})
    near = _best(_compared(start, donors, k), k).groupBy("_rid", "feature").agg(
        F.when(F.count("*") == k, F.max("distance")).alias("reach"))
    missing = F.aggregate("x", F.lit(0), lambda n, v: n + F.when(F.isnan(v), 1).otherwise(0))
    reach = near.groupBy("_rid").agg(F.count("reach").alias("known"), F.max("reach").alias("reach"))
    reached = incomplete.join(reach, "_rid", "left").select("_rid", F.when(
        F.col("known") == missing, F.col("reach") * (1 + 1e-9)).otherwise(float("inf")).alias("reach"))

    def spans(batches):
        """The bands within reach of each row: those of whole rows by its first feature, and of others by each."""
        for batch in batches:
            x, lead, reach = _numbers(batch.column(1)), batch.column(2).to_numpy(), batch.column(3).to_numpy()
            value = x[np.arange(len(x)), lead]
            low, high = np.zeros(len(x), np.int32), np.zeros(len(x), np.int32)
            for i, edges in enumerate(limits):
                at = lead == i
                low[at], high[at] = (np.searchsorted(edges, value[at] + s * reach[at]) for s in (-1, 1))
            is_first = (~np.isnan(x)).argmax(1) == lead
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(is_first), pa.array(low), pa.array(high)],
                                             ["_rid", "x", "lead", "reach", "is_first", "low", "high"])

    wide = leads.join(reached, "_rid").select("_rid", "x", "lead", "reach").mapInArrow(
        spans, "_rid string, x array<double>, lead int, reach double, is_first boolean, low int, high int")
    wide = wide.withColumn("band", F.explode(F.sequence("low", "high")))
    wide = wide.join(sizes, ["lead", "band"]).filter("is_first or not whole")
    wide = wide.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select("_rid", "x", "reach", *CELL)
    found = _compared(wide, donors, k)

    # Donors without a shared feature: the first in table order for each set of features that they have.
    kinds = incomplete.withColumn("kind", F.transform("x", F.isnan))
    gaps = kinds.select("_rid", "kind", F.posexplode("x").alias("feature", "value"))
    heads = gaps.filter(~F.isnan("value")).withColumn("_n", F.row_number().over(
        Window.partitionBy("kind", "feature").orderBy("_rid"))).filter(F.col("_n") <= k)
    heads = heads.select("feature", F.col("kind").alias("theirs"), F.col("_rid").alias("donor"), "value")
    gaps = gaps.filter(F.isnan("value")).drop("value")
    apart = gaps.join(F.broadcast(heads), "feature").filter(F.forall(F.zip_with("kind", "theirs", lambda a, b: a | b), lambda v: v))
    found = found.unionByName(apart.select("_rid", "feature", F.lit(float("inf")).alias("distance"), "donor", "value"))

    filled = _best(found, k).groupBy("_rid", "feature").agg(
        F.when(F.min("distance") < float("inf"), F.avg("value")).alias("imputed"))
    overall = F.element_at(F.array(*[F.lit(m).cast("double") for m in means]), F.col("feature") + 1)
    name = F.element_at(F.array(*[F.lit(c) for c in names]), F.col("feature") + 1)
    return gaps.join(filled, ["_rid", "feature"], "left").join(rows.select("_rid", "trans_num"), "_rid").select(
        "trans_num", name.alias("feature"), F.coalesce("imputed", overall).alias("imputed"))
