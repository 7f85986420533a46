"""Prepare a document table for language-model training, stage by stage.

Every stage takes all documents that the one before kept.  Rejected documents
go, near-duplicates are reduced to one, benchmark passages are cut out, and
what is left is encoded.  Results between stages are tables in the folder that
the cluster shares, so a failed stage can start again from the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm import decontaminate, near_duplicates, toxicity, weak_quality, word_bpe
from payrisk.llm.queries import vocabulary_path
from payrisk.llm.storage import stored
from payrisk.sources.tables import read_table

#: Rejected rows up to which their numbers are sent to every executor; beyond, Spark joins by shuffling.
BROADCAST_ROWS = 2_000_000

#: Column that numbers the rows of a stage: ids may be missing, or shared by different texts.
ROW = "_pipeline_row"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, from its file and its place in it, which stay the same.

    ``docs`` is read from Parquet files, with no steps in between.
    """
    files = docs.select(F.col("_metadata.file_path").alias("_pipeline_file")).distinct()
    files = stored(files.withColumn("_pipeline_number", F.row_number().over(Window.orderBy("_pipeline_file"))), "files")
    rows = docs.select("*", F.col("_metadata.file_path").alias("_pipeline_file"), F.col("_metadata.row_index").alias(ROW))
    return rows.join(files, "_pipeline_file").withColumn(
        ROW, F.shiftleft(F.col("_pipeline_number").cast("long"), 40) + F.col(ROW)).drop("_pipeline_file", "_pipeline_number")


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row isn't rejected."""
    rejected = stored(rejected.select(ROW), "rejected")
    small = rejected.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(rejected) if small else rejected, ROW, "left_anti").drop(ROW)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, taken together, find good."""
    rows = numbered(docs)
    return without(rows, weak_quality.judge_quality(rows, doc_id=ROW).where(~F.col("kept")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without insults, as the labelled ones of them teach."""
    rows = numbered(docs)
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return without(rows, toxicity.score_toxicity(rows, model, doc_id=ROW).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows = numbered(docs)
    grouped = near_duplicates.group_near_duplicates(rows, doc_id=ROW, shingle=5)
    return without(rows, grouped.where(F.col(ROW) != F.col("component_id")))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that benchmark items have as well; ``n_chars``, if there, follows the text."""
    clean = decontaminate.remove_passages(numbered(docs), read_table(spark, sf_dir, "benchmark"), doc_id=ROW).drop(ROW)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return word_bpe.encode_texts(docs, vocabulary_path("word_bpe_49k.json")).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, from the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
