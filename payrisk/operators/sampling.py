"""Exact, seeded stratified splits, samples and folds.

Rows get a seeded 64-bit hash of a row identity; within each class the
exact rank by (hash, identity) decides the split, so each class gets
exactly the requested count and the same seed picks the same rows.
Ranks come from :func:`payrisk.operators.ranking.rank_within`, which never
sorts a whole class in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.ranking import rank_within


def with_row_id(df: DataFrame, row_index: bool = True) -> DataFrame:
    """Add ``_rid``, a stable identity of each input row (file and row
    position, zero-padded so text order is table order); repeated rows stay
    separate rows.  Apply it directly to a file scan.  Formats without a row
    index (CSV) use the scan's row order within each task instead."""
    if not row_index:
        return df.withColumn("_rid", F.concat(F.col("_metadata.file_path"), F.lit("#"),
                                              F.lpad(F.monotonically_increasing_id().cast("string"), 20, "0")))
    return df.withColumn("_rid", F.concat(F.col("_metadata.file_path"), F.lit("#"),
                                          F.lpad(F.col("_metadata.row_index").cast("string"), 15, "0")))


def class_ranks(df: DataFrame, label: str, seed: int) -> DataFrame:
    """Add ``_rank``: the 0-based seeded-random rank of each row in its class."""
    h = F.xxhash64(F.lit(seed), F.col("_rid"))
    ranked = rank_within(df.withColumn("_h", h).withColumn("_cls", F.coalesce(F.col(label).cast("string"),
                                                                               F.lit("<null>"))),
                         "_cls", "_h", "_rid")
    return ranked


def class_counts(df: DataFrame, label: str) -> dict:
    """Row count per class (a small driver-side dictionary, one entry per class)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def stratified_split(df: DataFrame, label: str = "is_fraud", test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: for each class of n rows exactly round-half-up(test_share
    x n) rows are 'test', the rest 'train'.  ``df`` must carry ``_rid``."""
    counts = df.groupBy(F.coalesce(F.col(label).cast("string"), F.lit("<null>")).alias("_cls")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    k = F.floor(F.col("_n") * F.lit(test_share) + F.lit(0.5))
    ranked = class_ranks(df, label, seed).join(F.broadcast(counts.withColumn("_k", k)), "_cls")
    return (ranked.withColumn("split", F.when(F.col("_rank") < F.col("_k"), "test").otherwise("train"))
            .drop("_h", "_cls", "_rank", "_n", "_k"))


def stratified_sample(df: DataFrame, n: int, label: str = "is_fraud", seed: int = 42) -> DataFrame:
    """Exactly min(max(1, floor(n x fraud_ratio)), frauds) fraud rows and
    min(n - that, legitimate rows) legitimate rows, drawn without
    replacement by seeded rank; output order is shuffled.  ``df`` must carry
    ``_rid``."""
    counts = class_counts(df, label)
    total = sum(counts.values())
    frauds, legit = counts.get(1, 0), counts.get(0, 0)
    ratio = frauds / total if total else 0.0
    want_f = min(max(1, int(n * ratio)), frauds)
    want_l = min(n - want_f, legit)
    ranked = class_ranks(df.filter(F.col(label).isin(0, 1)), label, seed)
    keep = ((F.col(label) == 1) & (F.col("_rank") < want_f)) | ((F.col(label) == 0) & (F.col("_rank") < want_l))
    return ranked.filter(keep).orderBy(F.xxhash64(F.lit(seed + 1), F.col("_rid"))).drop("_h", "_cls", "_rank")


def stratified_folds(df: DataFrame, folds: int, label: str = "is_fraud", seed: int = 42) -> DataFrame:
    """Add ``fold`` (0 to folds - 1): dealing each class's seeded ranking
    round-robin, so fold sizes of a class differ by at most one."""
    return class_ranks(df, label, seed).withColumn("fold", (F.col("_rank") % folds).cast("int")) \
        .drop("_h", "_cls", "_rank")
