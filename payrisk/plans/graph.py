"""The payment graph: edges, vertices and traversals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.operators import graph
from payrisk.session import new_output_dir, use_utc
from payrisk.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def fraud_edges(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the fraud edges and the user and merchant vertex sets."""
    out_dir = out_dir or new_output_dir(spark, "fraud_graph")
    edges = graph.fraud_edges(_t(spark, folder, "transactions"))
    edges.write.mode("overwrite").parquet(f"{out_dir}/edges")
    stored = spark.read.parquet(f"{out_dir}/edges")
    users, merchants = graph.graph_vertices(stored)
    users.write.mode("overwrite").parquet(f"{out_dir}/users")
    merchants.write.mode("overwrite").parquet(f"{out_dir}/merchants")
    return stored


def transacted_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.transacted_edges(_t(spark, folder, "transactions"))


def fraud_network(spark: SparkSession, folder: str, users=None, depth: int = 2, limit: int = 50) -> DataFrame:
    """Fraud merchants near the given users; by default every known user."""
    wanted = users if users is not None else _t(spark, folder, "users").select("user_id")
    return graph.fraud_network(_t(spark, folder, "transactions"), wanted, depth, limit)


def fraud_paths(spark: SparkSession, folder: str, max_hops: int = 2, limit: int = 50) -> DataFrame:
    return graph.fraud_paths(_t(spark, folder, "transactions"), max_hops, limit)


def top_fraud_users(spark: SparkSession, folder: str) -> DataFrame:
    return graph.top_fraud_users(_t(spark, folder, "transactions"), _t(spark, folder, "users"))
