"""The relational store: range-split snapshots and batched appends over JDBC.

A snapshot is read in parallel by splitting one column into contiguous
ranges, one predicate per task, plus one predicate for null values, so no
row is lost or read twice however many ranges are used.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _literal(v) -> str:
    if isinstance(v, datetime):
        return f"TIMESTAMP '{v.isoformat(sep=' ')}'"
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)


def range_predicates(column: str, bounds: list) -> list[str]:
    """Predicates that split ``column`` at ``bounds`` (ascending) into
    ``len(bounds) + 1`` disjoint ranges, plus ``column IS NULL``."""
    preds = []
    lo = None
    for b in bounds:
        cond = f"{column} < {_literal(b)}"
        preds.append(cond if lo is None else f"{column} >= {_literal(lo)} AND {cond}")
        lo = b
    preds.append(f"{column} IS NOT NULL" if lo is None else f"{column} >= {_literal(lo)}")
    preds.append(f"{column} IS NULL")
    return preds


def even_bounds(lo, hi, parts: int) -> list:
    """``parts - 1`` evenly spaced inner bounds between ``lo`` and ``hi``."""
    if parts <= 1:
        return []
    if isinstance(lo, datetime):
        step = (hi - lo) / parts
        return [lo + step * i for i in range(1, parts)]
    step = (hi - lo) / parts
    return [lo + step * i for i in range(1, parts)]


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, bounds: list,
                     properties: dict | None = None) -> DataFrame:
    """Snapshot ``table`` over JDBC, one task per range predicate."""
    return spark.read.jdbc(url, table, predicates=range_predicates(column, bounds),
                           properties=properties or {})


def read_in_ranges(table: DataFrame, column: str, bounds: list) -> DataFrame:
    """The same range split applied to a table Spark already reads, as a
    union of filtered scans; used where the store is a file table."""
    parts = [table.filter(F.expr(p)) for p in range_predicates(column, bounds)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 1000) -> None:
    """Append rows to a store table in batches of ``batch_size``."""
    (df.write.mode("append").option("batchsize", str(batch_size))
       .jdbc(url, table, properties=properties or {}))
