"""Jobs over a folder of tables: each reads what it needs and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm import (decontaminate, hard_negatives, licenses, near_duplicates, ngram_trie, page_text, phrases,
                         token_files, toxicity, url_filter, weak_quality, word_bpe)
from payrisk.session import new_output_dir
from payrisk.sources.tables import read_table


def vocabulary_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    return word_bpe.encoding_digests(read_table(spark, folder, "documents"),
                                     vocabulary or vocabulary_path("word_bpe_49k.json"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, matching rule and verdict for the address of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_terms")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, quality and verdict of every document."""
    return weak_quality.judge_quality(read_table(spark, folder, "documents"))


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is in benchmark passages, and of which items."""
    found = decontaminate.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_archive(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write every document as token ids to compressed files and read them back."""
    files = token_files.write_token_files(
        read_table(spark, folder, "documents"), new_output_dir(spark, "tokens"),
        vocabulary or vocabulary_path("byte_bpe_50k.json"))
    return token_files.read_token_files(files)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that every document is, or that its lines name."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"), licenses.known_licenses(spark))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model of the labelled documents outside the fold that is held out for tests."""
    documents = read_table(spark, folder, "documents").where(toxicity.fold(F.col("doc_id"), 4) != 2)
    return toxicity.train_toxicity(documents, read_table(spark, folder, "labels"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that doesn't learn from the fold marked ``held_out``."""
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", (toxicity.fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document; the one with the smallest id in a group is kept."""
    grouped = near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"))
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, by a model that doesn't learn from the fold marked ``held_out``."""
    documents = read_table(spark, folder, "documents")
    return ngram_trie.score_texts(documents, toxicity.fold(F.col("doc_id"), 10) == 0)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(read_table(spark, folder, "pages"))


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.find_phrases(read_table(spark, folder, "documents"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector.

    Components are rounded down to 256ths, so scores are exact.  A seventh of
    the rows gets the next label, as if mislabelled, so that close vectors
    with different labels exist.
    """
    rows = read_table(spark, folder, "embeddings").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = rows.select("vec_id", label.alias("label"), vector.alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)
