"""Fixed phrases of each language, found by how much more often their words meet than chance would have it.

Texts are cut by prefix-free parsing: certain words, chosen by their hash,
begin a new chunk, and each chunk runs on over the first words of the next one.
Passages that many texts share so give the same chunks, whatever stands before
them.  Phrases are counted inside the distinct chunks only, times the chunk's
frequency; a phrase belongs to the chunk in which it begins, so what
overlaps is counted once.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.storage import stored
from payrisk.llm.text import LOWER, mix, span_hashes, windows

#: Words in the longest phrase.
LONGEST = 5

#: One word in so many begins a new chunk; a chunk without any is cut after ``MOST``.
TRIGGER, MOST = 16, 256

#: Bits of the filter that holds the frequent phrases of one length, and bits in each of its stored pieces.
FILTER_BITS, PIECE_BITS = 1 << 26, 1 << 15

#: Text counted at once by a task.
BATCH_BYTES = 8 << 20

#: Bytes between words, and bytes that no phrase crosses.
_BLANK, _STOP = np.zeros(256, bool), np.zeros(256, bool)
_BLANK[[0x20, 0x09]] = True
_STOP[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes; hash, first and end byte of each word; and where pieces begin, as numbers of words."""
    large = pa.large_string()
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(large), ""), pa.scalar("\n", large), pa.scalar("", large))
    _, offsets, data = ended.buffers()
    offsets = np.frombuffer(offsets, np.int64)[ended.offset:ended.offset + len(ended) + 1]
    data = LOWER[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]]
    stop = _STOP[data]
    edge = np.zeros(len(data) + 2, np.int8)
    edge[1:-1] = ~(stop | _BLANK[data])
    step = np.diff(edge)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    hashes = np.maximum(span_hashes(data, start, end), np.uint64(1))
    return data, hashes, start, end, offsets - offsets[0], np.searchsorted(start, np.flatnonzero(stop))


def parts_of(batches, size: int = BATCH_BYTES):
    """Batches of about ``size`` bytes, none of them empty."""
    for batch in batches:
        step = max(1, len(batch) * size // max(batch.nbytes, 1))
        for first in range(0, len(batch), step):
            yield batch.slice(first, step)


def chunk_bytes(words: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.append(0, offsets[1:] * 8).astype(np.int32)), pa.py_buffer(words.tobytes())])


def chunks(docs: DataFrame) -> DataFrame:
    """Distinct chunks of rows of ``lang`` and ``text``.

    ``words`` are the 64-bit hashes of a chunk's words, with 0 between pieces
    that no phrase crosses; the first ``own`` belong to the chunk and the rest
    to the next one; ``n`` of its own are words; the chunk occurs ``times``.
    """
    def cut(batches):
        for batch in parts_of(batches):
            _, hashes, start, _, texts, pieces = split_words(batch.column(1))
            if not len(start):
                continue
            pieces = np.unique(pieces[pieces < len(start)])
            first = np.unique(np.searchsorted(start, texts[:-1]))  # the first word of each text
            first = first[first < len(start)]
            first += np.searchsorted(pieces, first, side="right")
            words = np.insert(hashes, pieces, np.uint64(0))
            new = (words % np.uint64(TRIGGER) == 0) & (words != 0)
            new[0] = new[first] = True
            begin = np.flatnonzero(new)
            begin = np.flatnonzero((np.arange(len(words)) - begin[np.cumsum(new) - 1]) % MOST == 0)
            text_end = np.append(first[1:], len(words))[np.searchsorted(first, begin, side="right") - 1]
            own = np.diff(np.append(begin, len(words)))
            size = np.minimum(own + LONGEST - 1, text_end - begin)
            offsets = np.append(0, np.cumsum(size))
            place = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size)
            text = np.searchsorted(texts, start, side="right") - 1
            text = np.insert(text, pieces, text[pieces])[begin]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), chunk_bytes(words[place], offsets),
                                              pa.array(own, pa.int32()),
                                              pa.array(np.add.reduceat(words != 0, begin, dtype=np.int32))],
                                             ["lang", "words", "own", "n"])

    rows = docs.mapInArrow(cut, "lang string, words binary, own int, n int")
    return rows.groupBy("lang", "words", "own", "n").agg(F.count("*").alias("times"))


class Chunks:
    """The words of a batch of chunks one after the other, with ``row``, the number of each word's chunk."""

    def __init__(self, batch: pa.RecordBatch):
        column = batch.column(1).cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        self.words = np.frombuffer(column.buffers()[2], np.uint64)[offsets[0] // 8:offsets[-1] // 8]
        self.offsets = (offsets - offsets[0]) // 8
        self.row = np.repeat(np.arange(len(batch)), np.diff(self.offsets))
        self.stops = np.append(0, np.cumsum(self.words == 0))
        self.own = np.arange(len(self.words)) - self.offsets[self.row] < batch.column(2).to_numpy()[self.row]
        self.times = batch.column(4).to_numpy()
        self.tongue = tongues(batch.column(0))

    def begins(self, size: int) -> np.ndarray:
        """Where the chunks' own phrases of ``size`` words begin."""
        at = np.flatnonzero(self.own[:max(len(self.own) - size + 1, 0)])
        return at[(at + size <= self.offsets[self.row[at] + 1]) & (self.stops[at + size] == self.stops[at])]

    def keys(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of phrases in their languages."""
        return mix(windows(self.words, size)[at] ^ self.tongue[self.row[at]])

    def counts(self, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct keys, where each occurs first, and how often it occurs."""
        keys, first, same = np.unique(keys, return_index=True, return_inverse=True)
        times = np.zeros(len(keys), np.int64)
        np.add.at(times, same, self.times[self.row[at]])
        return keys, at[first], times


def filter_of(keys: DataFrame) -> np.ndarray:
    """A filter of fixed size with a bit for each ``key``; a few others may have one too."""
    place = F.pmod("key", F.lit(FILTER_BITS))
    pieces = keys.groupBy((place / PIECE_BITS).cast("int").alias("piece")).agg(
        F.bitmap_construct_agg(place % PIECE_BITS).alias("bits"))
    out = np.zeros((FILTER_BITS // PIECE_BITS, PIECE_BITS // 8), np.uint8)
    for piece, bits in pieces.collect():
        out[piece] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(FILTER_BITS - 1)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def frequent_keys(parts: DataFrame, size: int, shorter, least: int) -> np.ndarray:
    """A filter with a bit for each phrase of ``size`` words that may occur ``least`` times.

    Only phrases are counted whose first and last ``size - 1`` words may both
    be frequent, by the filter ``shorter``.  When the filter fills up, more is
    counted in vain, and the result stays the same.
    """
    def count(batches):
        for batch in parts_of(batches):
            chunks = Chunks(batch)
            at = chunks.begins(size)
            if size > 1:
                at = at[holds(shorter.value, chunks.keys(at, size - 1))]
                at = at[holds(shorter.value, chunks.keys(at + 1, size - 1))]
            keys, _, times = chunks.counts(at, chunks.keys(at, size))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["key", "f"])

    keys = parts.mapInArrow(count, "key long, f long").groupBy("key").agg(F.sum("f").alias("f"))
    return filter_of(keys.where(F.col("f") >= least))


def count_phrases(parts: DataFrame, frequent, least: int) -> DataFrame:
    """Phrases of 1 to 5 words that occur ``least`` times: ``lang``, ``words`` (their hashes) and the count ``f``."""
    def count(batches):
        for batch in parts_of(batches):
            chunks = Chunks(batch)
            for size in range(1, LONGEST + 1):
                at = chunks.begins(size)
                keys = chunks.keys(at, size)
                seen = holds(frequent.value, keys)
                keys, first, times = chunks.counts(at[seen], keys[seen])
                words = chunks.words[first[:, None] + np.arange(size)].reshape(-1).view(np.int64)
                phrases = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * size, pa.int32()), pa.array(words))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(chunks.row[first])), phrases, pa.array(times)],
                                                 ["lang", "words", "f"])

    rows = parts.mapInArrow(count, "lang string, words array<long>, f long")
    return rows.groupBy("lang", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def spellings(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """``hash`` and ``word`` of the words of rows of ``lang`` and ``text`` whose hash is a ``key`` of ``hashes``."""
    chosen = docs.sparkSession.sparkContext.broadcast(filter_of(hashes))

    def find(batches):
        for batch in parts_of(batches):
            data, hashes, start, end, _, _ = split_words(batch.column(1))
            at = np.flatnonzero(holds(chosen.value, hashes))
            keys, first = np.unique(hashes[at], return_index=True)
            whole = data.tobytes()
            words = [whole[a:b] for a, b in zip(start[at[first]].tolist(), end[at[first]].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(words, pa.binary()).cast(pa.string())],
                                             ["hash", "word"])

    return docs.mapInArrow(find, "hash long, word string").groupBy("hash").agg(F.min("word").alias("word"))


def tongues(lang: pa.Array) -> np.ndarray:
    """A hash of each row's language."""
    names = lang.dictionary_encode()
    hashes = b"".join(hashlib.blake2b(v.as_py().encode(), digest_size=8).digest() for v in names.dictionary)
    return np.frombuffer(hashes, np.uint64)[names.indices.to_numpy()]


def find_phrases(docs: DataFrame, *, text: str = "text", lang: str = "lang", least: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words of each language, best first.

    Words are separated by spaces and tabs; phrases don't cross other white
    space or ``.,;:!?``.  A-Z count as lower case.  A phrase is a candidate if
    it occurs ``least`` times (``a``).  Its ``score`` is 1000 times the ratio
    of its count to what two independent parts (``l`` and ``r`` occurrences
    among ``n`` words) would give, for the cut with the lowest ratio; the first
    such cut counts.  A phrase that occurs only inside one longer candidate is
    left out.  Ties go to the more frequent phrase, then to the first in byte
    order.  Rows without language count as ``und``; rows without text have no
    words.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    parts = stored(chunks(rows), "chunks")
    send = docs.sparkSession.sparkContext.broadcast
    frequent = None
    for size in range(1, LONGEST + 1):
        longer = frequent_keys(parts, size, frequent, least)
        frequent = send(longer if frequent is None else frequent.value | longer)
    known = stored(count_phrases(parts, frequent, least), "phrases")
    total = parts.groupBy("lang").agg(F.sum(F.col("n") * F.col("times")).alias("n"))
    candidates = known.where(F.size("words") > 1).withColumnRenamed("f", "a")
    length = F.size("words")

    inner = candidates.where(length > 2).select("lang", "a", F.explode(F.array(
        F.slice("words", 1, length - 1), F.slice("words", 2, length - 1))).alias("words"))
    inner = inner.groupBy("lang", "words").agg(F.max("a").alias("outer"))
    kept = candidates.join(inner, ["lang", "words"], "left").where("outer is null or outer < a").drop("outer")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), length - 1)))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")),
                             "right": F.slice("words", F.col("k") + 1, length - F.col("k"))})
    cuts = cuts.join(known.select("lang", F.col("words").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("words").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    cuts = cuts.join(total, "lang").withColumn("score", F.expr(
        "(1000BD * cast(a as decimal(17,0)) * cast(n as decimal(17,0))) div "
        "(cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    scored = cuts.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best"))

    # Only equal scores and counts are ordered by words, so few phrases have to be spelled out.
    ahead = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("best.a"))
    leading = stored(scored.withColumn("ahead", F.rank().over(ahead)).where(F.col("ahead") <= top), "leading-phrases")
    spelled = leading.select("lang", "best", "words", F.posexplode("words").alias("i", "hash"))
    spelled = spelled.join(spellings(rows, spelled.select(F.col("hash").alias("key"))), "hash").groupBy("lang", "words").agg(
        F.first("best").alias("best"), F.sort_array(F.collect_list(F.struct("i", "word"))).alias("spelled"))
    phrases = spelled.select("lang", "best.*", F.array_join("spelled.word", " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
