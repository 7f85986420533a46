"""Language-model scores from n-gram tries in Elias-Fano code.

The n-grams of a corpus are dealt by hash to shards of bounded size.  Each
shard is a trie: its contexts are a monotone sequence, monotone pointers lead
from a context to its successors, and each successor has a probability in one
byte.  Both sequences are stored in Elias-Fano code, in a file that is mapped
into memory.  Texts are scored in chunks.  A chunk asks each shard for its
n-grams all at once, so neither a text nor a shard has to hold the model.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.text import mix, text_chunks

#: Added to each word's count; one more word stands for all that are unknown.
PRIOR = 0.1

#: Bytes of text scored together, and for each of which there is a part of the model.
CHUNK_TEXT = 12 << 20

#: Bits of an n-gram that tell its context and its last word apart within a shard.
CONTEXT_BITS, WORD_BITS = 24, 22

#: Weight of the orders 1, 2 and 3 at the start of a text, and how far each word pulls back to it.
START_WEIGHTS, RETURN = np.array([0.7, 0.15, 0.15]), 0.02

END = np.uint64(0x5851F42D4C957F2D)

#: Counts that a code stands for: exact up to 32, then in steps of a tenth; a count has the code next below.
LEVELS = np.append(np.arange(33), np.floor(32 * 1.1 ** np.arange(1, 224))).astype(np.float64)


class Monotone:
    """A sequence that never falls, in Elias-Fano code: low bits as they are, high bits in unary."""

    @staticmethod
    def encode(values: np.ndarray, universe: int) -> bytes:
        width = 0
        while len(values) and universe >> (8 * width) > len(values):
            width += 1
        high = (values >> (8 * width)).astype(np.int64)
        bits = np.zeros(len(values) + (universe >> (8 * width)) + 1, np.uint8)
        bits[high + np.arange(len(values))] = 1
        low = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])
        head = np.array([len(values), width, len(bits)], np.int64)
        return head.tobytes() + low.tobytes() + np.packbits(bits).tobytes()

    def __init__(self, data: memoryview, at: int):
        self.size, self.width, bits = np.frombuffer(data, np.int64, 3, at).tolist()
        at += 24
        self.low = np.frombuffer(data, np.uint8, self.size * self.width, at).reshape(self.size, self.width)
        at += self.low.size
        self.high = np.frombuffer(data, np.uint8, -(-bits // 8), at)
        self.bits, self.end = bits, at + len(self.high)

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, count=self.bits))
        return (ones - np.arange(self.size)) << (8 * self.width) | self._low()

    def _low(self) -> np.ndarray:
        low = np.zeros(self.size, np.int64)
        for i in range(self.width):
            low |= self.low[:, i].astype(np.int64) << (8 * i)
        return low

    def find(self, values: np.ndarray) -> np.ndarray:
        """Where each value stands, or -1: the high bits lead to a bucket, the low bits to the place in it."""
        zeros = np.append(-1, np.flatnonzero(np.unpackbits(self.high, count=self.bits) == 0))
        high = values >> (8 * self.width)
        first, last = zeros[high] + 1 - high, zeros[high + 1] - high
        return search(self._low(), values & ((1 << (8 * self.width)) - 1), first, last)


def search(sorted_parts: np.ndarray, values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Place of each value in its own sorted part [first, last), or -1."""
    low, size = first.copy(), last - first
    top = int(size.max(initial=0))
    while top > 0:  # halve all parts together
        half = size >> 1
        go = (size > 0) & (sorted_parts[np.minimum(low + half, len(sorted_parts) - 1)] < values)
        low = np.where(go, low + half + 1, low)
        size = np.where(go, size - half - 1, half)
        top >>= 1
    found = (low < last) & (sorted_parts[np.minimum(low, max(len(sorted_parts) - 1, 0))] == values) if len(
        sorted_parts) else np.zeros(len(values), bool)
    return np.where(found, low, -1)


class Trie:
    """Successors by context, each with the code of its probability."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        """``keys``: sorted and distinct, the context in the high bits; ``counts``: at least 1."""
        context, word = keys >> WORD_BITS, keys & ((1 << WORD_BITS) - 1)
        starts = np.flatnonzero(np.append(True, context[1:] != context[:-1])) if len(keys) else np.zeros(0, np.int64)
        codes = (np.searchsorted(LEVELS, counts, side="right") - 1).astype(np.uint8)
        with tempfile.TemporaryFile() as file:  # has no name, and goes with its last mapping
            for part in (Monotone.encode(context[starts], 1 << CONTEXT_BITS),
                         Monotone.encode(np.append(starts, len(keys)), len(keys) + 1),
                         word.astype(np.uint32).tobytes(), codes.tobytes()):
                file.write(part)
            file.flush()
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.contexts = Monotone(self.map, 0)
        self.pointers = Monotone(self.map, self.contexts.end)
        self.words = np.frombuffer(self.map, np.uint32, len(keys), self.pointers.end)
        self.codes = np.frombuffer(self.map, np.uint8, len(keys), self.pointers.end + self.words.nbytes)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The code of each n-gram; 0 for those that the trie doesn't have."""
        out = np.zeros(len(keys), np.uint8)
        context = self.contexts.find(keys >> WORD_BITS)
        known = np.flatnonzero(context >= 0)
        pointers = self.pointers.values()
        word = (keys[known] & ((1 << WORD_BITS) - 1)).astype(np.uint32)
        place = search(self.words, word, pointers[context[known]], pointers[context[known] + 1])
        out[known[place >= 0]] = self.codes[place[place >= 0]]
        return out


def packed(values: np.ndarray) -> bytes:
    """Whole numbers, as bytes in planes and compressed; sorted ones take least when given as differences."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[1:]), np.uint8).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :data[0]] = planes.T
    return out.view("<u8").reshape(-1).astype(np.int64)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with one end after each text, and where each text begins in them."""
    parts, sizes = [], []
    for texts in text_chunks(column):
        hashes, _, _, first = texts.words()
        parts.append(np.insert(hashes, first[1:], END))
        sizes.append(np.diff(first) + 1)
    starts = np.append(0, np.cumsum(np.concatenate(sizes))) if sizes else np.zeros(1, np.int64)
    return np.concatenate([np.zeros(0, np.uint64), *parts]), starts


def ngrams(words: np.ndarray, starts: np.ndarray, shards: int) -> list[np.ndarray]:
    """Keys of order 1, 2 and 3 for each token: the shard in the high bits, then the place in it.

    An end stands before each text; the first token has no trigram, and its
    key is that of the bigram.
    """
    before = np.append(END, words[:-1])  # texts end with an end, so this one stands before the next as well
    pair = mix(before * np.uint64(0x2545F4914F6CDD1D) + words)
    third = np.append(END, before[:-1])
    context = mix(third * np.uint64(0x9E3779B97F4A7C15) ^ mix(before))
    context[starts[:-1]] = before[starts[:-1]]
    triple = mix(context * np.uint64(0xA0761D6478BD642F) + words)

    def key(whole: np.ndarray, context: np.ndarray) -> np.ndarray:
        shard = (whole >> np.uint64(40)) % np.uint64(shards)
        place = (mix(context) >> np.uint64(64 - CONTEXT_BITS) << np.uint64(WORD_BITS)) | (
            words & np.uint64((1 << WORD_BITS) - 1))
        return (shard << np.uint64(CONTEXT_BITS + WORD_BITS) | place).astype(np.int64)

    return [words, key(pair, before), key(triple, context)]


PLACE = (1 << (CONTEXT_BITS + WORD_BITS)) - 1


def asked(column: pa.Array, learn: np.ndarray, shards: int, chunk: int) -> pa.Table:
    """What a chunk of texts asks the shards: its different n-grams, and how often its texts to learn from have them."""
    words, starts = tokens(column)
    learned = np.repeat(learn, np.diff(starts))
    columns: dict[str, list] = {}
    for order, keys in enumerate(ngrams(words, starts, shards), 1):
        different, number = np.unique(keys, return_inverse=True)
        counts = np.bincount(number[learned], minlength=len(different))
        bounds = shard_bounds(different, order, shards)
        columns[f"keys{order}"], columns[f"counts{order}"] = [], []
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = different[a:b].view(np.int64) if order == 1 else different[a:b] & PLACE
            columns[f"keys{order}"].append(own.tobytes() if order == 1 else packed(np.diff(own, prepend=0)))
            columns[f"counts{order}"].append(packed(counts[a:b]))
    return pa.table({"shard": pa.array(np.arange(shards), pa.int32()), "chunk": pa.array([chunk] * shards, pa.int32()),
                     **{k: pa.array(v, pa.binary()) for k, v in columns.items()}})


def shard_bounds(keys: np.ndarray, order: int, shards: int) -> np.ndarray:
    """Where each shard begins in sorted keys; single words are dealt by ranges of their hashes."""
    if order == 1:
        edges = np.array([(s << 64) // shards for s in range(1, shards)], np.uint64)
    else:
        edges = np.arange(1, shards, dtype=np.int64) << (CONTEXT_BITS + WORD_BITS)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]).astype(np.int64)


def answered(table: pa.Table) -> pa.Table:
    """A shard: join what all chunks counted, and answer each.

    Single words are answered with their exact counts, longer n-grams with the
    codes of a trie.
    """
    columns = {"chunk": table["chunk"], "shard": table["shard"]}
    for order in (1, 2, 3):
        parts = [np.frombuffer(k, np.uint64) if order == 1 else np.cumsum(unpacked(k))
                 for k in table[f"keys{order}"].to_pylist()]
        keys, counts = np.concatenate(parts), np.concatenate([unpacked(c) for c in table[f"counts{order}"].to_pylist()])
        different, number = np.unique(keys, return_inverse=True)
        total = np.bincount(number, counts, len(different))
        if order == 1:
            answers = total[number].astype(np.int64)
        else:
            del number
            answers = Trie(different[total > 0], total[total > 0]).find(keys).astype(np.int64)
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        columns[f"found{order}"] = pa.array([packed(a) for a in np.split(answers, cuts)], pa.binary())
    return pa.table(columns)


def scored(texts: pa.Table, answers: pa.Table, shards: int, n: int, v: int) -> pa.Table:
    """Scores of a chunk's texts.

    Three orders predict each word, and a text's own words settle how much
    each counts: after a word, an order's weight is in proportion to what it
    gave that word.  Repeated passages thus go over to the longer n-grams and
    back.  All texts take each step together.
    """
    words, starts = tokens(texts["text"])
    answers = answers.sort_by("shard")
    found = []
    for order, keys in enumerate(ngrams(words, starts, shards), 1):
        _, number = np.unique(keys, return_inverse=True)
        found.append(np.concatenate([unpacked(a) for a in answers[f"found{order}"].to_pylist()])[number])
    count = found[0].astype(float)
    single = (count + PRIOR) / (n + PRIOR * (v + 1))
    # A context is as frequent as the n-gram it is.  Codes round down, so contexts take the level above.
    above = np.append(LEVELS[1:], np.inf)
    rounded = lambda code: np.where(code <= 32, LEVELS[code], above[code] - 1)
    before = np.append(count[-1:], count[:-1])  # every text ends with an end, which also stands before the next
    pair_before = np.append(0.0, rounded(found[1])[:-1])
    first = starts[:-1]
    double = np.where(before > 0, LEVELS[found[1]] / np.maximum(before, 1), single)
    pair_before[first] = 0
    triple = np.where(pair_before > 0, LEVELS[found[2]] / np.maximum(pair_before, 1), double)
    given = np.stack([single, np.minimum(double, 1), np.minimum(triple, 1)])

    size = np.diff(starts)
    order = np.argsort(-size, kind="stable")
    at, longest = first[order], size[order]
    active = np.searchsorted(-longest, -np.arange(1, int(size.max(initial=0)) + 1), side="right")
    weights = np.repeat(START_WEIGHTS[:, None], len(order), 1)
    result = np.zeros(len(words))
    back = RETURN * START_WEIGHTS[:, None]
    for step, k in enumerate(active.tolist()):
        here = at[:k] + step
        share = weights[:, :k] * given[:, here]
        whole = share.sum(0)
        result[here] = whole
        weights = (1 - RETURN) * share / whole + back
    total = lambda x: np.add.reduceat(x, first) if len(first) else np.zeros(0)
    return pa.table({
        "id": texts["id"], "held_out": texts["held_out"], "n_tokens": pa.array(size, pa.int64()),
        "n_known": pa.array(total((count > 0).astype(np.int64)), pa.int64()),
        "train_tokens": pa.array([n] * len(size), pa.int64()), "base_score": pa.array(total(np.log10(single))),
        "score": pa.array(total(np.log10(result)))})


def totals(docs: DataFrame) -> tuple[int, int, int]:
    """Tokens and different tokens of the texts to learn from, and the bytes of all texts."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches):
        known, pending, size, n = np.zeros(0, np.uint64), [], 0, 0
        for batch in batches:
            learned = batch.filter(pc.invert(batch.column(1)))
            size += batch.column(0).nbytes
            for texts in text_chunks(learned.column(0)):
                hashes = texts.words()[0]
                n += len(hashes) + len(texts)
                pending.append(np.unique(np.append(hashes, END)))
                if sum(map(len, pending)) > len(known) + (1 << 21):
                    known, pending = np.unique(np.concatenate([known, *pending])), []
        known = np.unique(np.concatenate([known, *pending]))
        bounds = shard_bounds(known, 1, parts)
        yield pa.RecordBatch.from_pylist([
            {"part": i, "n": n * (i == 0), "size": size * (i == 0), "words": known[a:b].tobytes()}
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))])

    def distinct(table: pa.Table) -> pa.Table:
        words = np.unique(np.frombuffer(b"".join(table["words"].to_pylist()), np.uint64))
        return pa.table({"n": [sum(table["n"].to_pylist())], "size": [sum(table["size"].to_pylist())], "v": [len(words)]})

    found = (docs.select("text", "held_out").mapInArrow(count, "part long, n long, size long, words binary")
             .groupBy("part").applyInArrow(distinct, "n long, size long, v long"))
    row = found.agg(F.sum("n"), F.sum("v"), F.sum("size")).first()
    return tuple(x or 0 for x in row)


def score_texts(docs: DataFrame, held_out: Column, *, doc_id: str = "doc_id", text: str = "text",
                chunk_text: int = CHUNK_TEXT) -> DataFrame:
    """Log10 probability of each text under a trigram model of those that aren't ``held_out``.

    One row per text: its id, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that the learned texts have), ``train_tokens``,
    ``base_score`` (single words only) and ``score``.  A null or empty text
    consists of its end; ``held_out`` null counts as false.  Repeated rows
    count each.  With nothing to learn from, all words are unknown.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    n, v, size = totals(rows)
    chunks = max(1, -(-size // chunk_text))
    id_type = docs.schema[doc_id].dataType.simpleString()
    placed = rows.withColumn("chunk", F.pmod(F.xxhash64("id", F.length("text")), F.lit(chunks)).cast("int"))

    def ask(key, table):
        learn = ~table["held_out"].combine_chunks().to_numpy(zero_copy_only=False)
        return asked(table["text"], learn, chunks, key[0].as_py())

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return scored(texts, answers, chunks, n, v)

    blocks = ", ".join(f"keys{i} binary, counts{i} binary" for i in (1, 2, 3))
    asks = placed.groupBy("chunk").applyInArrow(ask, f"shard int, chunk int, {blocks}")
    answers = asks.groupBy("shard").applyInArrow(
        answered, "chunk int, shard int, found1 binary, found2 binary, found3 binary")
    result = placed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
               "score double")
    return result.withColumnRenamed("id", doc_id)
