"""Text quality by weak supervision.

Simple rules look at each text and vote that it is bad, that it is good, or
abstain.  No rule decides alone: expectation-maximisation over the counts of
vote patterns estimates how often each rule votes each way on good and on bad
texts, and a text is kept when the posterior probability of being good is high
enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.storage import stored
from payrisk.llm.text import SPACE, span_hashes, text_chunks, windows

#: Each rule votes bad from the first figure on and good up to the second; in between it abstains.
RULES = {
    "symbols_per_word": (0.1, 0.01),       # one of #*$%&|<> to ten words
    "exclamations_per_word": (0.2, 0.05),  # exclamation and question marks
    "sign_share": (0.06, 0.02),            # bytes of words that are no letters, digits or common punctuation
    "capital_share": (0.5, 0.2),           # A-Z among A-Z and a-z
    "duplicate_line_share": (0.3, 0.05),   # lines equal to an earlier one
    "repeated_share": (0.3, 0.05),         # words in windows that occur again
    "stutter_share": (0.3, 0.05),          # words equal to the word before
    "word_length": (15.0, 12.0),           # bytes of the mean word
}

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MARKS = np.isin(np.arange(256), np.frombuffer(b"!?", np.uint8))
PLAIN = np.isin(np.arange(256), np.frombuffer(b".,;:'\"()-", np.uint8)) | (np.arange(256) >= 128) | np.array(
    [chr(i).isalnum() for i in range(256)])
WINDOW = 8

#: A rule calls a good text bad at most this often; what looks worse is taken as evidence about the texts.
MAX_FALSE_ALARM = 0.01

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it occurred earlier."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order[1:][same]] = often[order[:-1][same]] = True
    again[order[1:][same]] = True
    return often, again


def measure(texts) -> dict[str, np.ndarray]:
    """The counts and the rules' figures of each text of a chunk."""
    data, n = texts.data, len(texts)
    row_key = np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes, starts, ends, first = texts.words(lower=False)
    n_words = np.diff(first)
    row = np.repeat(np.arange(n), n_words)

    # Words covered by a window that the same text has at least twice.
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(hashes) >= WINDOW:
        whole = np.flatnonzero(row[:len(row) - WINDOW + 1] == row[WINDOW - 1:])
        often, _ = _repeated(windows(hashes, WINDOW)[whole] ^ row_key[row[whole]])
        np.add.at(covered, whole[often], 1)
        np.add.at(covered, whole[often] + WINDOW, -1)
    in_window = np.cumsum(covered)[:-1] > 0
    stutter = np.zeros(len(hashes), bool)
    stutter[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])

    # Lines: the bytes between line feeds and the ends of the texts.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
    line_row = np.sort(np.concatenate([np.arange(n), np.searchsorted(texts.offsets, breaks, side="right") - 1]))
    line_ends = np.append(line_starts[1:], len(data))
    last = np.append(line_row[1:] != line_row[:-1], True)
    line_ends = np.where(last, line_ends, line_ends - 1)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_row = line_starts[has_word], line_ends[has_word], line_row[has_word]
    _, again = _repeated(span_hashes(data, line_starts, line_ends) ^ row_key[line_row])

    total = lambda flags, of: np.bincount(of[flags], minlength=n)
    in_word = ~SPACE[data]
    counts = {
        "n_words": n_words,
        "word_chars": texts.sums(in_word & ((data & 0xC0) != 0x80)),  # a code point has one byte that isn't 10xxxxxx
        "n_symbols": texts.sums(SYMBOLS[data]),
        "n_dup_lines": total(again, line_row),
        "n_repeat_words": total(in_window, row),
    }
    words = np.maximum(n_words, 1)
    capitals, small = texts.sums((data >= 65) & (data <= 90)), texts.sums((data >= 97) & (data <= 122))
    return counts | {
        "symbols_per_word": counts["n_symbols"] / words,
        "exclamations_per_word": texts.sums(MARKS[data]) / words,
        "sign_share": texts.sums(in_word & ~PLAIN[data]) / np.maximum(texts.sums(in_word), 1),
        "capital_share": capitals / np.maximum(capitals + small, 1),
        "duplicate_line_share": counts["n_dup_lines"] / np.maximum(np.bincount(line_row, minlength=n), 1),
        "repeated_share": counts["n_repeat_words"] / words,
        "stutter_share": total(stutter, row) / words,
        "word_length": texts.sums(in_word) / words,
    }


def votes(figures: dict[str, np.ndarray]) -> np.ndarray:
    """The rules' votes as digits of a number to base 3: 0 abstains, 1 is good, 2 is bad.  No words: all abstain."""
    pattern = np.zeros(len(figures["n_words"]), np.int64)
    for name, (bad, good) in RULES.items():
        vote = np.where(figures[name] >= bad, 2, np.where(figures[name] <= good, 1, 0))
        pattern = pattern * 3 + np.where(figures["n_words"] > 0, vote, 0)
    return pattern


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch.column(1)):
            figures = measure(texts)
            columns = [batch.column(0).slice(texts.first, len(texts))]
            columns += [pa.array(figures[c], pa.int64()) for c in COUNTS] + [pa.array(votes(figures), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", *COUNTS, "pattern"])


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of being good for each vote pattern, by expectation-maximisation.

    The rules are taken as independent given the class.  The start takes a
    text with a bad vote as probably bad, and a good text gets a given bad vote
    in at most ``MAX_FALSE_ALARM`` of cases, which settles which of the two
    classes is called good.  A few imagined texts keep probabilities off 0 and 1.
    """
    digits = np.stack([patterns // 3 ** k % 3 for k in range(len(RULES))][::-1], 1)
    one_hot = (digits[:, :, None] == np.arange(3)).astype(float)
    good = np.where((digits == 2).any(1), 0.1, 0.95)
    for _ in range(rounds):
        share = np.stack([good, 1 - good]) * counts
        vote = np.einsum("cp,prv->crv", share, one_hot) + np.array([[[0.5, 1.5, 0.1]], [[0.5, 0.5, 0.5]]])
        vote /= vote.sum(2, keepdims=True)
        vote[0, :, 2] = np.minimum(vote[0, :, 2], MAX_FALSE_ALARM)
        vote[0] /= vote[0].sum(1, keepdims=True)
        prior = (share.sum(1) + 1) / (counts.sum() + 2)
        log = np.log(prior) + np.einsum("prv,crv->pc", one_hot, np.log(vote))
        new = 1 / (1 + np.exp(np.clip(log[:, 1] - log[:, 0], -500, 500)))
        if np.abs(new - good).max(initial=0) < 1e-9:
            break
        good = new
    return good


def judge_quality(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.5,
                  min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """One row per text: its id, counts, ``base_failed``, ``quality`` (posterior probability) and ``kept``.

    Texts with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` percent of their words in repeated windows fail
    outright; of the others, those with ``quality >= threshold`` are kept.
    Null and empty texts have no words and fail.  Repeated rows are judged
    alike, and an empty table gives an empty result.

    Texts are read once.  What follows works on a small stored table of
    counts; the driver sees the counts of the different vote patterns only,
    of which there are at most 3 to the number of rules.
    """
    spark = docs.sparkSession
    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS) + ", pattern long"
    measured = stored(docs.select(F.col(doc_id).alias("id"), text).mapInArrow(_measured, schema), "quality")
    seen = measured.groupBy("pattern").count().collect()
    patterns = np.array([r["pattern"] for r in seen], np.int64)
    good = fit_label_model(patterns, np.array([r["count"] for r in seen], float)) if seen else []
    posterior = spark.createDataFrame([(int(p), float(g)) for p, g in zip(patterns, good)],
                                      "pattern long, quality double")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (measured.join(F.broadcast(posterior), "pattern")
            .select(F.col("id").alias(doc_id), *COUNTS, failed.alias("base_failed"), "quality",
                    (~failed & (F.col("quality") >= threshold)).alias("kept")))
