"""Groups of near-duplicate documents.

Documents are compared by their sets of word shingles.  Fast similarity
sketching fills a fixed number of bins in rounds: each round throws every
shingle into a bin, and the last rounds give each bin a turn of its own, so
every bin is filled however few shingles there are, and the share of equal
bins keeps close to the sets' similarity.  Documents with an equal band of bins
are candidates, and each link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.storage import stored
from payrisk.llm.text import Texts, mix, text_chunks, windows

SHINGLE = 4
PERCENT = 80

#: Bins of a sketch: bands of so many bins each.  At similarity 0.8 all bands differ once in 20 million pairs.
BANDS, BAND_BINS = 32, 4
BINS = BANDS * BAND_BINS

#: Shingles of a leader's members that one task holds at a time; more members are dealt into blocks.
BLOCK = 1_000_000

#: Up to so many candidates' ids are sent to every executor to pick their texts; beyond, Spark joins by shuffling.
BROADCAST_IDS = 2_000_000

_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text has its whole sequence, one without words none."""
    hashes, _, _, first = texts.words()
    grams = windows(hashes, size)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(grams[a:b - size + 1]))
        else:
            out.append(windows(hashes[a:b], b - a) if b > a else grams[:0])
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The bins of each set, one row for each; an empty set has no hits and keeps its bins at the highest value."""
    bins = np.full((len(sets), BINS), np.uint64(2 ** 64 - 1))
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate([np.zeros(0, np.uint64), *sets])
    flat = bins.reshape(-1)
    for turn in range(2 * BINS):
        if not len(values):
            break
        thrown = mix(values ^ _SEEDS[turn])
        to = (thrown >> np.uint64(57)).astype(np.int64) if turn < BINS else turn - BINS
        rank = np.uint64(turn) << np.uint64(55) | (thrown & np.uint64((1 << 55) - 1))
        np.minimum.at(flat, row * BINS + to, rank)
        open_ = (bins == np.uint64(2 ** 64 - 1)).any(1)[row]
        values, row = values[open_], row[open_]
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One key for each band of each sketch."""
    keys = np.zeros((len(bins), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_BINS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bins[:, i::BAND_BINS])
    return keys.view(np.int64)


def sketched(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``id``, ``n`` (shingles), ``digest`` of the set and ``bands`` of each row of ``id`` and ``text``."""
    def sketch(batches):
        for batch in batches:
            for texts in text_chunks(batch.column(1)):
                sets = shingle_sets(texts, shingle)
                keys = band_keys(sketches(sets))
                digests = [digest_of(s) for s in sets]
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS),
                                                 pa.array(keys.reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests, pa.binary()), bands], ["id", "n", "digest", "bands"])

    return docs.mapInArrow(sketch, "id long, n long, digest binary, bands array<long>")


def digest_of(shingles: np.ndarray) -> bytes | None:
    """Stands for a set; an empty one has none."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def shingle_rows(docs: DataFrame, shingle: int) -> DataFrame:
    """``digest`` and ``shingles`` (the sorted set as bytes) of each ``text``."""
    def cut(batches):
        for batch in batches:
            for texts in text_chunks(batch.column(0)):
                sets = shingle_sets(texts, shingle)
                yield pa.RecordBatch.from_arrays([pa.array([digest_of(s) for s in sets], pa.binary()),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())], ["digest", "shingles"])

    return docs.mapInArrow(cut, "digest binary, shingles binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets share at least ``percent`` of all their shingles."""
    def compare(batches):
        for batch in batches:
            same = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                shared = int((y[at] == x).sum())
                same[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(same))

    return (pairs.join(sets.select(F.col("digest").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("digest").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a binary, b binary"))


def connected(links: DataFrame) -> DataFrame:
    """``digest`` and ``component`` (its smallest digest) of everything that the links ``a``, ``b`` touch.

    Links are moved to the smallest neighbour, from larger and from smaller
    ends in turn, until each component is a star around its smallest one; the
    number of rounds grows with the logarithm of the components' size.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                   "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = stored(small.select("l.*").where("a > b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("digest"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())


def led(buckets: DataFrame) -> DataFrame:
    """``leader``, ``digest`` and ``n`` of each member that meets the leader in a bucket.

    ``buckets`` has ``key``, ``digest``, ``n`` and the ``size`` of the bucket.
    The member with the largest buckets leads: among near copies of one text,
    that text shares more buckets with the copies than they share with each other.
    """
    known = buckets.groupBy("digest").agg(F.sum("size").alias("known"))
    leaders = buckets.join(known, "digest").groupBy("key").agg(F.max(F.struct("known", "digest"))["digest"].alias("leader"))
    return buckets.join(leaders, "key").where("digest != leader").select("leader", "digest", "n").distinct()


class Block:
    """Members of one leader, held with their sets to be compared with others."""

    def __init__(self):
        self.members, self.values = [], None

    def add(self, digest: bytes, component: bytes, apart: bool, shingles: np.ndarray) -> None:
        self.members.append((digest, component, apart, shingles))

    def close(self, percent: int) -> list[tuple[bytes, bytes]]:
        """Sort the shingles of all members; the links of those that are apart from the leader."""
        self.sizes = np.array([len(m[3]) for m in self.members])
        values = np.concatenate([m[3] for m in self.members])
        order = np.argsort(values)
        self.values, self.owner = values[order], np.repeat(np.arange(len(self.members)), self.sizes)[order]
        return [link for digest, component, apart, shingles in self.members if apart
                for link in self.links(digest, component, shingles, percent)]

    def links(self, digest: bytes, component: bytes, shingles: np.ndarray, percent: int) -> list[tuple[bytes, bytes]]:
        """One link of a set to each other component in which a member is similar enough."""
        start = np.searchsorted(self.values, shingles, "left")
        count = np.searchsorted(self.values, shingles, "right") - start
        at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(self.owner[at], minlength=len(self.members))
        similar = np.flatnonzero(100 * shared >= percent * (len(shingles) + self.sizes - shared))
        found = {self.members[i][1]: self.members[i][0] for i in similar.tolist()}
        return [(digest, other) for c, other in found.items() if c != component]


def further_links(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links ``a``, ``b`` that still join ``components`` among the ``members`` of a leader.

    Members in another component than their leader are compared with all
    members of other components, on the full sets.  Members are dealt into
    blocks, and those apart from the leader visit every block.
    """
    placed = (members.join(components.withColumnRenamed("component", "_own"), "digest", "left")
              .join(components.select(F.col("digest").alias("leader"), F.col("component").alias("_main")), "leader", "left")
              .select("leader", "digest", "n", F.coalesce("_own", "digest").alias("component"),
                      (F.coalesce("_own", "digest") != F.coalesce("_main", "leader")).alias("apart")))
    mixed = placed.groupBy("leader").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.ceil(F.sum("n") / BLOCK).alias("blocks")).where("low < high")
    dealt = placed.join(mixed, "leader").withColumn("home", F.pmod(F.xxhash64("digest"), "blocks"))
    visits = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("home"))
    rows = dealt.select("leader", F.col("home").alias("block"), F.lit(False).alias("visits"), "apart", "digest", "component") \
        .union(dealt.where("apart and blocks > 1").select("leader", F.explode(visits), F.lit(True), "apart", "digest", "component"))
    rows = rows.join(sets, "digest").select("leader", "block", "visits", "apart", "digest", "component", "shingles") \
        .repartition("leader", "block").sortWithinPartitions("leader", "block", "visits")

    def link(batches):
        key, block = None, Block()
        for batch in batches:
            links = []
            for *now, visiting, apart, digest, component, at in zip(*[c.to_pylist() for c in batch.columns[:6]],
                                                                    range(len(batch))):
                shingles = np.frombuffer(batch.column(6)[at].as_buffer(), np.uint64)
                if now != key:
                    if block.members and block.values is None:
                        links += block.close(percent)
                    key, block = now, Block()
                if not visiting:
                    block.add(digest, component, apart, shingles.copy())
                    continue
                if block.members and block.values is None:
                    links += block.close(percent)
                if block.members:
                    links += block.links(digest, component, shingles, percent)
            yield link_rows(links)
        if block.members and block.values is None:
            yield link_rows(block.close(percent))

    return rows.mapInArrow(link, "a binary, b binary")


def link_rows(links: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a for a, _ in links], pa.binary()),
                                       pa.array([b for _, b in links], pa.binary())], ["a", "b"])


def group_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                          percent: int = PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents are linked if ``percent`` of the shingles that either has
    are in both.  Ids are whole numbers.  Null and empty texts have no
    shingles and no links.  Rows are grouped by their texts, so rows that
    repeat an id or have none are treated like all others; ``component_id``
    is null only where no row of the component has an id.

    Documents with equal sets are one class from the start, so copies never
    meet in pairs.  In each bucket (classes with an equal band) all members
    are compared with its leader.  Members that this leaves in another
    component than their leader are compared with all others that it leads, so
    every two texts that share a bucket are either compared or already joined.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    known = stored(sketched(rows, shingle), "sketches")
    classes = known.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.min("n").alias("n"),
                                                         F.min("bands").alias("bands"))
    members = classes.select("digest", "id", "n", F.explode("bands").alias("key"))
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stored(members.join(sizes, "key").select("key", "digest", "id", "n", "size"), "buckets")
    involved = buckets.select(F.col("id").alias("_id")).distinct()
    if involved.count() <= BROADCAST_IDS:
        involved = F.broadcast(involved)
    texts = rows.join(involved, F.col("id").eqNullSafe(F.col("_id")), "left_semi").select("text")
    sets = stored(shingle_rows(texts, shingle).where("digest is not null").dropDuplicates(["digest"]), "shingles")
    members = stored(led(buckets), "led")
    links = confirmed(members.select(F.col("leader").alias("a"), F.col("digest").alias("b")), sets, percent)
    first = connected(links)
    more = further_links(members, first, sets, percent)
    components = connected(first.select(F.col("digest").alias("a"), F.col("component").alias("b")).union(more))
    heads = known.where("n > 0").groupBy("digest").agg(F.min("id").alias("id")).join(components, "digest", "left")
    heads = stored(heads.select("digest", "id", F.coalesce("component", "digest").alias("component")), "classes")
    lowest = heads.groupBy("component").agg(F.min("id").alias("head"))
    heads = heads.join(lowest, "component").select("digest", "head")
    return known.join(heads, "digest", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("head")).otherwise(F.col("id")).alias("component_id"))
