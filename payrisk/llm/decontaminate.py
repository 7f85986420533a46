"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of neighbouring words.  A document's own
windows are hashed as they are scanned, looked up in the set of item windows,
and compared word by word on a hit.  With a set that fits every executor this is
one pass over the documents, which shuffles only hits and one row for each
document; with a larger one, the hashes of all windows are shuffled as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.storage import stored

WINDOW = 10

#: ASCII characters that separate words, before A-Z are put in lower case.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

#: Item windows up to which their table is sent to every executor; beyond, Spark joins by shuffling.
BROADCAST_WINDOWS = 1_000_000


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in lower case; null has none."""
    small = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(small, SEPARATOR + "+"), "")


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """One row per different window: ``size``, ``gram`` (its words), ``key`` (their hash) and ``item_ids``.

    An item with fewer words than a window, but not none, is one window.
    """
    cut = items.select(F.col(item_id).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
    cut = cut.where(F.size("words") > 0).withColumn("size", F.least(F.size("words"), F.lit(window)))
    grams = cut.select("item", "size", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("size") + 1),
        lambda i: F.slice(F.col("words"), i, F.col("size")))).alias("gram"))
    return (grams.groupBy("size", "gram").agg(F.collect_set("item").alias("item_ids"))
            .withColumn("key", F.xxhash64("gram")))


def positions(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """``at``, ``size`` and ``key`` (the hash) of each window of ``words``; position -1 stands for the row itself."""
    at = rows.select("*", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("at"))
    at = at.withColumn("size", F.explode(F.array(*map(F.lit, sizes))) if len(sizes) > 1 else F.lit(sizes[0]))
    at = at.where((F.col("at") >= 0) | (F.col("size") == sizes[0]))
    fits = (F.col("at") >= 0) & (F.col("at") + F.col("size") <= F.size("words"))
    return at.withColumn("key", F.when(fits, F.xxhash64(F.slice("words", F.col("at") + 1, F.col("size")))))


def looked_up(rows: DataFrame, grams: DataFrame, sizes: list[int]) -> DataFrame:
    """The same positions, hits only, by shuffling: first hashes alone, then the words of windows whose hash is known."""
    rows = stored(rows, "document-words")
    known = (positions(rows, sizes).where("key is not null").select("_row", "at", "size", "key")
             .join(grams.select("key").distinct(), "key", "left_semi")
             .groupBy("_row").agg(F.collect_list(F.struct("at", "size", "key")).alias("known")))
    window = lambda at, size, key, own: F.struct(at.alias("at"), size.alias("size"), key.alias("key"), own.alias("own"))
    itself = window(F.lit(-1), F.lit(0), F.lit(None).cast("long"), F.lit(None).cast("array<string>"))
    hits = F.transform("known", lambda k: window(k["at"], k["size"], k["key"], F.slice("words", k["at"] + 1, k["size"])))
    return rows.join(known, "_row", "left").select(
        "_id", "_row", "_digest", F.size("words").alias("n"),
        F.inline(F.when(F.col("known").isNull(), F.array(itself)).otherwise(F.concat(F.array(itself), hits))))


def passages(docs: DataFrame, items: DataFrame, doc_id: str, text: str, item_id: str, item_text: str,
             window: int) -> DataFrame:
    """``find_passages`` with the digest of each row's text as ``_digest``."""
    grams = stored(item_windows(items, item_id, item_text, window), "item-windows")
    sizes = {r["size"]: r["n"] for r in grams.groupBy("size").agg(F.count("*").alias("n")).collect()}
    small = sum(sizes.values()) <= BROADCAST_WINDOWS
    sizes = sorted(sizes) or [window]
    grams = grams.withColumnRenamed("size", "gram_size")
    rows = docs.select(F.col(doc_id).alias("_id"), F.monotonically_increasing_id().alias("_row"),
                       F.xxhash64(text).alias("_digest"), words_of(F.col(text)).alias("words"))
    if small:
        found = positions(rows, sizes).join(F.broadcast(grams), "key", "left")
        own, n = F.slice("words", F.col("at") + 1, F.col("size")), F.size("words")
    else:
        found = looked_up(rows, grams, sizes).join(grams, "key", "left")
        own, n = F.col("own"), F.col("n")
    hit = F.col("at") >= 0
    found = found.where(~hit | (F.col("gram") == own)).select("_id", "_row", "_digest", n.alias("n"), "at", "size", "item_ids")
    united = found.groupBy("_row").agg(
        F.first("_id").alias("_id"), F.first("_digest").alias("_digest"), F.max("n").alias("n_words"),
        F.sort_array(F.collect_set(F.when(hit, F.struct("at", "size")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(hit, F.col("item_ids")))))).alias("item_ids"))
    run = lambda first, end: F.struct(first.alias("first"), (end - first).alias("size"))
    gaps = F.aggregate(
        "hits", F.struct(F.lit(0).alias("upto"), F.expr("cast(array() as array<struct<first:int,size:int>>)").alias("runs")),
        lambda acc, hit: F.struct(
            F.greatest(acc["upto"], hit["at"] + hit["size"]).alias("upto"),
            F.when(hit["at"] > acc["upto"], F.concat(acc["runs"], F.array(run(acc["upto"], hit["at"]))))
            .otherwise(acc["runs"]).alias("runs")),
        lambda acc: F.when(F.col("n_words") > acc["upto"],
                           F.concat(acc["runs"], F.array(run(acc["upto"], F.col("n_words"))))).otherwise(acc["runs"]))
    clean = united.withColumn("clean", gaps)
    clean_words = F.aggregate("clean", F.lit(0), lambda total, part: total + part["size"])
    return clean.select(F.col("_id").alias(doc_id), F.col("n_words").cast("long"),
                        (F.col("n_words") - clean_words).cast("long").alias("n_hit"), "item_ids", "clean", "_digest")


def find_passages(docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit``, ``item_ids`` and ``clean``.

    ``n_hit`` counts the words inside any item window, ``item_ids`` has the
    items with such windows as sorted strings, and ``clean`` the runs of other
    words as (first, size), first counted from 0.  A null or empty text has no
    words.  Rows that repeat an id or have none are documents of their own.
    Items without words or id match nothing; without any items or documents
    the result has no hits or no rows.
    """
    return passages(docs, items, doc_id, text, item_id, item_text, window).drop("_digest")


def remove_passages(docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                    drop_documents: bool = False) -> DataFrame:
    """The documents with the words of benchmark passages, and what separates them, cut out of the text.

    With ``drop_documents``, documents with any passage go instead.  Clean
    documents stay as they are; columns are those of ``docs``.
    """
    found = (passages(docs, items, doc_id, text, item_id, item_text, window).where(F.col("n_hit") > 0)
             .select(F.col(doc_id).alias("_id"), F.col("_digest"), F.col("clean").alias("_clean"))
             .dropDuplicates(["_id", "_digest"]))
    same = F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_digest"))
    if drop_documents:
        return docs.join(found, same, "left_anti")
    joined = docs.join(found, same, "left")
    pieces = F.regexp_extract_all(F.col(text), F.lit(f"{SEPARATOR}*{WORD}+"), F.lit(0))
    left = F.flatten(F.transform("_clean", lambda run: F.slice(pieces, run["first"] + 1, run["size"])))
    cut = F.concat(F.array_join(left, ""), F.regexp_extract(F.col(text), f"{SEPARATOR}*$", 0))
    return joined.withColumn(text, F.when(F.col("_clean").isNull(), F.col(text)).otherwise(cut)).select(docs.columns)
