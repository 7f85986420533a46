"""Writers shared by the jobs: partitioned tables and idempotent appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Text formats keep full microsecond timestamps.
TEXT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


# JSON texts and ids take a third less room than with Spark's default.
COMPACT = {"compression": "zstd"}


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      sort_cols: list[str] | None = None, fmt: str = "parquet", tasks: int | None = None,
                      only: dict[str, str] | None = None, complete: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite), so re-running
    a date replaces that date and leaves the others untouched.

    Rows are range-partitioned on the partition columns followed by
    ``sort_cols`` (or a row hash), so a large date is spread over many
    writing tasks in contiguous slices instead of landing in one task, and
    each file is sorted by ``sort_cols``.

    ``only`` names one partition by all its columns: rows of others are left
    out, and the partition is replaced even when no row is left for it.
    ``complete`` says that ``df`` is the whole table: partitions without rows
    go as well.
    """
    spark = df.sparkSession
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tail = [F.col(c).asc_nulls_last() for c in sort_cols] if sort_cols else [F.xxhash64(*df.columns)]
    out = df.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in partition_cols], *tail)
    if sort_cols:
        out = out.sortWithinPartitions(*partition_cols, *[F.col(c).asc_nulls_last() for c in sort_cols])
    if only:
        for column, value in only.items():
            out = out.filter(F.col(column).cast("string") == value)
        folder = "/".join(f"{c}={only[c]}" for c in partition_cols)
        (out.drop(*partition_cols).write.mode("overwrite").options(**(TEXT_OPTIONS if fmt != "parquet" else COMPACT))
            .format(fmt).save(f"{path.rstrip('/')}/{folder}"))
        return
    (out.write.mode("overwrite").options(**(TEXT_OPTIONS if fmt != "parquet" else COMPACT))
        .option("partitionOverwriteMode", "static" if complete else "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path))


def read_back(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a written table with the schema and column order of ``like``."""
    opts = TEXT_OPTIONS if fmt != "parquet" else {}
    return spark.read.schema(like.schema).options(**opts).format(fmt).load(path).select(*like.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def append_new_by_key(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                      staging_path: str | None = None, fmt: str = "parquet",
                      partition_by: list[str] | None = None) -> DataFrame | None:
    """Append the rows of ``df`` whose ``keys`` are not yet stored at ``path``.

    With a ``staging_path`` (a folder of this run), the new rows are first
    written there and then appended, and the returned DataFrame is exactly
    what this call added.  Without one they are written once, and nothing is
    returned.  Files appear only when the whole write is done, so a failure
    leaves no half batch behind.  Running it again with the same rows appends
    nothing, which makes the sink idempotent across restarts.  ``df`` must
    hold at most one row per key.
    """
    new_rows = df
    if path_exists(spark, path):
        stored = spark.read.format(fmt).load(path).select(*keys)
        new_rows = df.join(stored, on=keys, how="left_anti")
    staged = None
    if staging_path:
        new_rows.write.mode("overwrite").format(fmt).save(staging_path)
        staged = new_rows = spark.read.schema(df.schema).format(fmt).load(staging_path)
    writer = new_rows.write.mode("append").format(fmt).options(**(COMPACT if fmt == "parquet" else {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return staged
