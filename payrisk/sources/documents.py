"""Nested documents: chargeback disputes and merchant product catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """One row per product with its 1-based position; null or empty product
    arrays give no rows, repeated catalogue rows give repeated rows."""
    return catalog.select("merchant_id", F.posexplode("products").alias("_pos", "p")).select(
        "merchant_id", (F.col("_pos") + 1).cast("int").alias("position"),
        "p.sku", "p.name", "p.price", "p.category")


def flatten_disputes(disputes: DataFrame) -> DataFrame:
    """One row per (dispute, evidence entry), values exactly as stored; a
    dispute with null or empty evidence keeps one row with null entries."""
    return disputes.select(
        "transaction_id", "user_id", "reason", "status", "amount", "created_at",
        F.explode_outer("evidence").alias("evidence_key", "evidence_value"))


def read_documents(spark, path: str, schema=None, options: dict | None = None) -> DataFrame:
    """Read JSON documents (one per line) with an optional declared schema
    and reader options (for example the documents' timestamp format)."""
    reader = spark.read.options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
