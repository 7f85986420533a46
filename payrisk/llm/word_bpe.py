"""Encode and decode texts with a word-level byte-pair vocabulary.

Frequent words are compiled, with their token ids as outputs, into a minimal
acyclic transducer: words share their beginnings and their endings, and the
numbers on the arcs of a word's path add up to its place in the table of
outputs.  The transducer is a flat file that tasks map into memory.  Words
that it doesn't hold are merged exactly, all words of a batch side by side.
"""

from __future__ import annotations

import hashlib
import json
import mmap
import re
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.pretokens import SPECIAL, Pieces, string_chunks, word_pieces

#: A word counts as frequent from this share of a task's words on; the most frequent words of all tasks are compiled.
LEAST_SHARE = 2e-5
LEXICON_WORDS = 50_000

NO_RANK = np.iinfo(np.int32).max


def _byte_signs() -> list[str]:
    """The printable sign that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Vocabulary:
    """Tokens and merges of a ``tokenizers`` file whose model has an end-of-word suffix."""

    def __init__(self, content: str):
        file = json.loads(content)
        model = file["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        signs = _byte_signs()
        self.inner = np.array([ids[s] for s in signs], np.int32)
        self.final = np.array([ids[s + suffix] for s in signs], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        key = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(key)
        self.pairs, self.ranks = key[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NO_RANK)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words (none empty), and where each word's begin and the last's end.

        The pair of lowest rank is merged until none is left.

        In each round every word merges all places of its lowest pair; pairs
        with the new token have higher ranks, so the order is that of one
        merge at a time.
        """
        if not words:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        coded = [w.encode() for w in words]
        size = np.array([len(w) for w in coded])
        data = np.frombuffer(b"".join(coded), np.uint8)
        last = np.cumsum(size) - 1
        symbol = self.inner[data]
        symbol[last] = self.final[data[last]]
        word = np.repeat(np.arange(len(words)), size)
        done_symbols, done_words = [], []
        rank = np.full(len(symbol), NO_RANK, np.int32)  # of the pair that begins here
        if len(symbol) > 1:
            rank[:-1] = np.where(word[1:] == word[:-1], self._rank(symbol[:-1], symbol[1:]), NO_RANK)
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            open_ = lowest != NO_RANK
            if not open_.all():
                done_symbols.append(symbol[~open_])
                done_words.append(word[~open_])
                symbol, word, rank, lowest = symbol[open_], word[open_], rank[open_], lowest[open_]
                if not len(symbol):
                    break
            here = rank == lowest
            at = np.flatnonzero(here)
            # In a run of overlapping places (a a a) every second one is merged.
            run = np.append(True, np.diff(at) != 1)
            offset = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[offset % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            new = np.zeros(len(symbol), bool)
            new[at] = True
            symbol, word, rank, new = symbol[keep], word[keep], rank[keep], new[keep]
            changed = new.copy()
            changed[:-1] |= new[1:]
            changed = np.flatnonzero(changed)
            rank[changed] = NO_RANK
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self._rank(symbol[changed], symbol[changed + 1])
        symbols, owners = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(owners, kind="stable")
        return symbols[order], np.append(0, np.cumsum(np.bincount(owners, minlength=len(words))))


def compile_lexicon(words: Iterable[str], vocabulary: Vocabulary) -> bytes:
    """The transducer of some words, as bytes that ``Lexicon`` reads.

    States are numbered as they are found to be new, last letters first, so
    equal endings are one state.
    """
    words = sorted({w for w in words if w})
    known: dict[tuple, int] = {}
    size: list[int] = []      # words that end at or below a state
    arcs: list[tuple] = []

    def settle(final: bool, out: list[tuple[int, int]]) -> int:
        key = (final, *out)
        if key not in known:
            known[key] = len(arcs)
            arcs.append(key)
            size.append(final + sum(size[to] for _, to in out))
        return known[key]

    path: list[list] = [[False, []]]  # open states: whether a word ends there, and the arcs that are settled
    letters: list[int] = []
    for word in [*words, ""]:
        codes = [*map(ord, word)]
        same = next((i for i, (a, b) in enumerate(zip(letters, codes)) if a != b), min(len(letters), len(codes)))
        while len(letters) > same:
            final, out = path.pop()
            path[-1][1].append((letters.pop(), settle(final, out)))
        for code in codes[same:]:
            letters.append(code)
            path.append([False, []])
        path[-1][0] |= bool(word)
    root = settle(*path[0])
    keys, targets, adds, finals = [], [], [], []
    for state, (final, *out) in enumerate(arcs):
        finals.append(final)
        add = int(final)
        for code, to in out:  # in order of their letters, as the words were
            keys.append(state << 21 | code)
            targets.append(to)
            adds.append(add)
            add += size[to]
    ids, ends = vocabulary.merge(words)
    parts = [np.array([root, len(arcs), len(keys), len(words), ends[-1]], np.int64), np.array(keys, np.int64),
             ends.astype(np.int64), np.array(targets, np.int32), np.array(adds, np.int32),
             ids.astype(np.int32), np.array(finals, np.int8)]
    return b"".join(p.tobytes() for p in parts)


class Lexicon:
    """A compiled lexicon, mapped into memory."""

    def __init__(self, content: bytes):
        with tempfile.TemporaryFile() as file:  # has no name, and goes with its last mapping
            file.write(content)
            file.flush()
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        self.root, states, arcs, words, ids = np.frombuffer(self.map, np.int64, 5).tolist()
        at = 40
        def take(kind, n):
            nonlocal at
            part = np.frombuffer(self.map, kind, n, at)
            at += part.nbytes
            return part
        self.keys, self.ends = take(np.int64, arcs), take(np.int64, words + 1)
        self.targets, self.adds, self.ids, self.final = (take(np.int32, arcs), take(np.int32, arcs),
                                                         take(np.int32, ids), take(np.int8, states))

    def find(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word ``codes[start:end]`` in the table of outputs, or -1."""
        place = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return place
        active, at = np.arange(len(starts)), starts.copy()
        state, total = np.full(len(starts), self.root, np.int64), np.zeros(len(starts), np.int64)
        while len(active):
            ended = at == ends[active]
            found = ended & (self.final[state] == 1)
            place[active[found]] = total[found]
            active, at, state, total = (x[~ended] for x in (active, at, state, total))
            key = state << 21 | codes[at]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            seen = self.keys[arc] == key
            active, at, arc, total = active[seen], at[seen] + 1, arc[seen], total[seen]
            state, total = self.targets[arc].astype(np.int64), total + self.adds[arc]
        return place


def normalised(text: str) -> str:
    """Composed characters in lower case; a sigma has one form, wherever it stands."""
    text = text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


class Encoder:
    """Texts to token ids and back, with a vocabulary and a lexicon of frequent words."""

    CONTRACTIONS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

    def __init__(self, vocabulary: Vocabulary, lexicon: bytes):
        self.vocabulary, self.lexicon = vocabulary, Lexicon(lexicon)
        self.tokens = np.array([t.encode() for t in vocabulary.tokens], object)
        self.frequent = [*self._written(self.lexicon.ids, self.lexicon.ends), (b"", b"")]  # the last is for place -1
        self.specials = re.compile("|".join(map(re.escape, vocabulary.special)) or r"(?!)")

    def _written(self, ids: np.ndarray, ends: np.ndarray) -> list[tuple[bytes, bytes]]:
        """For each word, its ids as bytes and its tokens as the vocabulary writes them."""
        data, tokens, cuts = ids.astype("<u4").tobytes(), self.tokens[ids].tolist(), ends.tolist()
        return [(data[4 * a:4 * b], tokens[a] if b == a + 1 else b" ".join(tokens[a:b]))
                for a, b in zip(cuts[:-1], cuts[1:])]

    def _encoded(self, pieces: Pieces) -> list[tuple[bytes, bytes]]:
        place = self.lexicon.find(pieces.codes, pieces.starts, pieces.ends)
        unseen = np.flatnonzero(place < 0)
        frequent = self.frequent
        out = [frequent[p] for p in place.tolist()]
        for i, word in zip(unseen.tolist(), self._written(*self.vocabulary.merge(pieces.distinct(unseen)))):
            out[i] = word
        return out

    def _by_rules(self, text: str) -> np.ndarray:
        """A text with contractions or special tokens, which are found before it is normalised."""
        out, at = [np.zeros(0, np.int32)], 0
        for special in [*self.specials.finditer(text), None]:
            part = text[at:special.start() if special else None]
            out.append(self.vocabulary.merge(self.CONTRACTIONS.findall(normalised(part)))[0])
            if special:
                out.append(np.array([self.vocabulary.special[special[0]]], np.int32))
                at = special.end()
        return np.concatenate(out)

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """For each text, its ids as little-endian 32-bit integers and the UTF-8 text that they decode to."""
        small = [normalised(t) for t in texts]
        odd = [bool(SPECIAL.search(t)) for t in small]
        pieces = word_pieces(["" if o else t for t, o in zip(small, odd)])
        encoded = self._encoded(pieces)
        for i, text in enumerate(texts):
            if odd[i]:
                own = self._by_rules(text)
                yield own.astype("<u4").tobytes(), self.decode(own)
            else:
                words = [encoded[p] for p in pieces.of_text(i)]
                yield b"".join([w[0] for w in words]), b" ".join([w[1] for w in words])

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens, separated by spaces, as the vocabulary writes them: its file names no decoder."""
        return b" ".join(self.tokens[ids].tolist())


def frequent_words(docs: DataFrame, text: str = "text", limit: int = LEXICON_WORDS,
                   least_share: float = LEAST_SHARE) -> list[str]:
    """The most frequent words, from counts over all texts.

    A word that has a share of all words has at least that share in some task,
    so each task reports only words from ``least_share`` on.
    """
    def count(batches):
        total = Counter()
        for batch in batches:
            for _, texts in string_chunks(batch.column(0)):
                pieces = word_pieces([normalised(t) for t in texts])
                counts = pieces.counts()
                often = np.flatnonzero(counts >= max(2, least_share * counts.sum() / 2))
                total.update(dict(zip(pieces.distinct(often), counts[often].tolist())))
        least = max(2, least_share * total.total())
        rows = [(w, n) for w, n in total.items() if n >= least]
        yield pa.RecordBatch.from_pydict({"word": pa.array([r[0] for r in rows], pa.string()),
                                          "n": pa.array([r[1] for r in rows], pa.int64())})

    found = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in found.orderBy(F.desc("n"), "word").limit(limit).collect()]


def encode_texts(docs: DataFrame, vocabulary_file: str, *, doc_id: str = "doc_id", text: str = "text",
                 lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """One row per text: its id, ``ids`` (array), ``n_tokens`` and ``decoded``.

    ``vocabulary_file`` is read on the driver and sent to the tasks with the
    lexicon; both have a fixed size.  Null texts are empty and have no ids.
    Every row gives one row; an empty table gives none.
    """
    rows = _encoded(docs, vocabulary_file, doc_id, text, lexicon_words, lambda ids, decoded: (
        np.frombuffer(ids, "<u4").astype(np.int32), decoded.decode()), "ids array<int>, decoded string",
        [pa.list_(pa.int32()), pa.string()])
    return rows.withColumn("n_tokens", F.size("ids").cast("long"))


def encoding_digests(docs: DataFrame, vocabulary_file: str, *, doc_id: str = "doc_id", text: str = "text",
                     lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """As ``encode_texts``, with SHA-256 digests of the ids and of the decoded text instead of these."""
    digest = lambda data: hashlib.sha256(data).hexdigest()
    return _encoded(docs, vocabulary_file, doc_id, text, lexicon_words, lambda ids, decoded: (
        len(ids) // 4, digest(ids), digest(decoded)), "n_tokens long, ids_sha256 string, decoded_sha256 string",
        [pa.int64(), pa.string(), pa.string()])


def _encoded(docs, vocabulary_file, doc_id, text, lexicon_words, shape, schema, types) -> DataFrame:
    with open(vocabulary_file, encoding="utf-8") as file:
        content = file.read()
    lexicon = compile_lexicon(frequent_words(docs, text, lexicon_words), Vocabulary(content))
    shared = docs.sparkSession.sparkContext.broadcast((content, lexicon))

    def encode(batches):
        encoder = None
        for batch in batches:
            for first, texts in string_chunks(batch.column(1)):
                encoder = encoder or Encoder(Vocabulary(shared.value[0]), shared.value[1])
                columns = zip(*(shape(*out) for out in encoder.encode(texts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *(pa.array(c, t) for c, t in zip(columns, types))],
                    names)

    names = ["_id", *(part.split()[0] for part in schema.split(", "))]
    id_type = docs.schema[doc_id].dataType.simpleString()
    return (docs.select(F.col(doc_id).alias("_id"), text).mapInArrow(encode, f"_id {id_type}, {schema}")
            .withColumnRenamed("_id", doc_id))
