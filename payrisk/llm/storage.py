"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from payrisk.session import new_output_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as Parquet to a new folder under the shared folder and read them from there.

    What follows no longer depends on the steps before: a lost executor
    costs its tasks, not the work that made the rows.
    """
    path = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
