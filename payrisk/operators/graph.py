"""The user-merchant payment graph as vertex and edge DataFrames.

Payments link users to merchants, so the graph is bipartite: every path
alternates user and merchant, and a merchant is always an odd number of
hops from a user.  The traversals use that to stay exact without
expanding the co-customer pairs of popular merchants.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fraud_edges(transactions: DataFrame) -> DataFrame:
    """One FRAUD_DETECTED edge per fraud payment; parallel edges kept."""
    return (transactions
            .filter(F.col("is_fraud") & F.col("user_id").isNotNull() & F.col("merchant_id").isNotNull())
            .select("user_id", "merchant_id", "transaction_id", "amount",
                    F.col("created_at").alias("timestamp")))


def graph_vertices(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct user and merchant vertices of an edge table."""
    return edges.select("user_id").distinct(), edges.select("merchant_id").distinct()


def transacted_edges(transactions: DataFrame) -> DataFrame:
    """One TRANSACTED_WITH edge per (user, merchant) pair with count and total."""
    return (transactions.filter(F.col("user_id").isNotNull() & F.col("merchant_id").isNotNull())
            .groupBy("user_id", "merchant_id")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.sum("amount").cast("decimal(25,2)").alias("total_amount")))


def _user_frame(users: Iterable[str] | DataFrame) -> DataFrame | list[str]:
    if isinstance(users, DataFrame):
        return users.select(users.columns[0]).toDF("user_id").distinct()
    return sorted(set(users))


def fraud_network(transactions: DataFrame, users: Iterable[str] | DataFrame,
                  depth: int = 2, limit: int = 50) -> DataFrame:
    """For each given user, the merchants within ``depth`` hops over payment
    links that also have a fraud link with that user.

    A fraud payment is itself a payment link, so every such merchant is a
    direct neighbour (hop 1); deeper hops can add no merchant.  The answer
    is therefore the user's fraud merchants, exact for any ``depth >= 1``,
    computed from one aggregation of fraud edges.
    """
    edges = fraud_edges(transactions)
    wanted = _user_frame(users)
    if isinstance(wanted, DataFrame):
        edges = edges.join(wanted, "user_id", "left_semi")
    else:
        edges = edges.filter(F.col("user_id").isin(wanted))
    if depth < 1:
        edges = edges.limit(0)
    pairs = edges.groupBy("user_id", "merchant_id").agg(F.count(F.lit(1)).alias("fraud_edges"))
    w = Window.partitionBy("user_id").orderBy("merchant_id")
    return (pairs.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= limit)
            .select("user_id", "merchant_id", F.lit(1).alias("hops"), F.col("fraud_edges").cast("bigint")))


def fraud_paths(transactions: DataFrame, max_hops: int = 2, limit: int = 50) -> DataFrame:
    """Undirected user-to-merchant paths over fraud edges, no edge used twice.

    Paths have 1 or 3 edges (bipartite graph) and are ordered by hops first.
    When there are at least ``limit`` fraud edges, single edges fill the
    answer and longer paths are never built; otherwise the edge table is
    smaller than ``limit`` and its 3-edge paths are few.
    """
    e = fraud_edges(transactions).select("user_id", "merchant_id", F.col("transaction_id").alias("e"))
    one = e.select("user_id", "merchant_id", F.lit(1).alias("hops"), F.array("e").alias("edge_ids"))
    order = [F.col("hops"), F.col("user_id"), F.col("merchant_id"), F.col("edge_ids")]
    n_edges = e.count() if max_hops >= 3 else 0
    paths = one
    if max_hops >= 3 and n_edges < limit:
        a = e.select(F.col("user_id").alias("u"), F.col("merchant_id").alias("m1"), F.col("e").alias("e1"))
        b = e.select(F.col("user_id").alias("u2"), F.col("merchant_id").alias("m1"), F.col("e").alias("e2"))
        c = e.select(F.col("user_id").alias("u2"), F.col("merchant_id").alias("m2"), F.col("e").alias("e3"))
        three = (a.join(b, "m1").filter(F.col("e1") != F.col("e2"))
                 .join(c, "u2").filter((F.col("e3") != F.col("e2")) & (F.col("e3") != F.col("e1")))
                 .select(F.col("u").alias("user_id"), F.col("m2").alias("merchant_id"),
                         F.lit(3).alias("hops"), F.array("e1", "e2", "e3").alias("edge_ids")))
        paths = one.unionByName(three)
    return paths.orderBy(*order).limit(limit).select("user_id", "merchant_id", F.col("hops").cast("int"), "edge_ids")


def top_fraud_users(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Fraud-edge count per user name (as stored), highest first.

    Edges are counted per user id before the join, then per name.
    """
    per_user = (transactions.filter(F.col("is_fraud") & F.col("merchant_id").isNotNull())
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    named = per_user.join(users.select("user_id", "name"), "user_id")
    return (named.groupBy("name").agg(F.sum("n").cast("bigint").alias("fraud_count"))
            .orderBy(F.col("fraud_count").desc(), F.col("name").asc()))
