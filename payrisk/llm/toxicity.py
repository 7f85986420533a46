"""Toxicity scores that see through inserted characters and gaps.

The subsequence kernel of two strings counts the subsequences they share, each
discounted by the length it spans, so ``i-d.i o t`` is still close to
``idiot``.  A few dozen landmark strings are learned from labelled texts; a
text is described by its best match with each, mapped by the Nyström method to
a space where inner products stand for the kernel, and judged there by a linear
support vector machine.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.llm.storage import stored
from payrisk.llm.text import LOWER, SPACE, Texts, text_chunks

#: Length of the shared subsequences, and the discount for each character they span.
ORDER, DECAY = 3, 0.6

#: Labelled texts that are used for learning, at most, of each class.
SAMPLE_TOXIC, SAMPLE_CLEAN = 1000, 2000

LANDMARKS = 64
SHORTEST, LONGEST = 4, 12

#: Words are compared in parts of this many bytes that overlap by half, whatever their length.
PART = 24

#: Bytes of text whose different words are compared together.
CHUNK_BYTES = 2 << 20

#: Words near a landmark that are compared with it together; this bounds the kernel's working memory.
NEAR_ROWS = 256

#: A landmark singles out at least so many, and such a share, of the sample's toxic texts.
LEAST_TEXTS, LEAST_SHARE = 3, 0.01

#: Bytes that stay in a text before it is cut into words: letters, digits and white space.
KEPT = SPACE | np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def subsequence_kernel(words: np.ndarray, landmark: bytes) -> np.ndarray:
    """Kernel of many words (rows of bytes, filled up with 0) with one landmark.

    ``inner[t]`` holds, for each end in the landmark, the discounted count of
    shared subsequences of the length so far that run on to that end.
    """
    n, width = words.shape
    letters = np.frombuffer(landmark, np.uint8)
    m = len(letters)
    prefix = np.ones((width + 1, m + 1, n), np.float32)
    total = np.zeros(n, np.float32)
    for length in range(1, ORDER + 1):
        new = np.zeros_like(prefix)
        for s in range(1, width + 1):
            run = np.zeros(n, np.float32)
            for t in range(1, m + 1):
                same = (words[:, s - 1] == letters[t - 1])
                match = np.where(same, prefix[s - 1, t - 1] * DECAY * DECAY, 0)
                if length == ORDER:
                    total += match
                run = DECAY * run + match
                new[s, t] = DECAY * new[s - 1, t] + run
        prefix = new
    return total


def nearly_holds(words: np.ndarray, landmark: bytes) -> np.ndarray:
    """Whether each word has the landmark in it, with a character or two inserted, missing or changed.

    Bit i of ``state[k]`` says that the landmark's first i+1 characters end
    here with k errors; all words take each step together.
    """
    errors = 1 if len(landmark) < 6 else 2
    one, last = np.uint16(1), np.uint16(1 << (len(landmark) - 1))
    masks = np.zeros(256, np.uint16)
    for i, letter in enumerate(landmark):
        masks[letter] |= np.uint16(1 << i)
    state = [np.full(len(words), (1 << k) - 1, np.uint16) for k in range(errors + 1)]
    found = np.zeros(len(words), np.uint16)
    for column in words.T:
        mask = masks[column]
        before = state[0]
        state[0] = ((before << one) | one) & mask
        for k in range(1, errors + 1):
            old = state[k]
            state[k] = (((old << one) | one) & mask) | before | ((before | state[k - 1]) << one) | one
            before = old
        found |= state[errors]
    return (found & last) != 0


def word_matrix(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes and the word of each row; long words have several rows.

    A space stands before and after a word, so that landmarks can tell its
    beginning and end; rows are filled up with 0.
    """
    size = ends - starts + 2
    parts = np.maximum(1, -(-(size - PART // 2) // (PART // 2)))
    owner = np.repeat(np.arange(len(starts)), parts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    at = (starts[owner] - 1 + step * (PART // 2))[:, None] + np.arange(PART)
    first, end = starts[owner][:, None], ends[owner][:, None]
    rows = np.where((at >= first) & (at < end), data[np.clip(at, 0, len(data) - 1)], 0).astype(np.uint8)
    rows[(at == first - 1) | (at == end)] = 32
    return rows, owner


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: tuple[bytes, ...]
    weights: np.ndarray   # of the best matches, the Nyström map included
    slope: float          # of the probability in the distance from the separating plane
    offset: float

    def matches(self, rows: np.ndarray) -> np.ndarray:
        """Similarity of each row with each landmark, 1 for rows that hold it whole.

        It is the highest kernel of any window a little longer than the
        landmark, so that a long word doesn't match by scattered characters.
        Rows without anything near the landmark have similarity 0.
        """
        out = np.zeros((len(rows), len(self.landmarks)), np.float32)
        for j, landmark in enumerate(self.landmarks):
            width = len(landmark) + 2
            own = subsequence_kernel(np.frombuffer(landmark, np.uint8)[None], landmark)
            holders = np.flatnonzero(nearly_holds(rows, landmark))
            for i in range(0, len(holders), NEAR_ROWS):
                near = holders[i:i + NEAR_ROWS]
                cut = np.lib.stride_tricks.sliding_window_view(np.pad(rows[near], ((0, 0), (0, 2))), width, axis=1)
                kernel = subsequence_kernel(cut.reshape(-1, width), landmark).reshape(len(near), -1).max(1)
                out[near, j] = np.minimum(kernel / own[0], 1) ** 2  # a kernel as well, with a wider gap
        return out

    def probability(self, features: np.ndarray) -> np.ndarray:
        margin = features @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500)))


def without_signs(texts: Texts) -> Texts:
    """The texts without ASCII signs other than white space, so that signs put into a word don't split it."""
    keep = KEPT[texts.data]
    return Texts(texts.data[keep], np.append(0, np.cumsum(texts.sums(keep))), texts.first)


def text_features(texts: Texts, model: ToxicityModel) -> np.ndarray:
    """For each text of a chunk, the best match of its words with each landmark.

    Runs of single characters between spaces count as one word besides, so
    spelling a word out doesn't hide it.
    """
    texts = without_signs(texts)
    hashes, starts, ends, first = texts.words()
    features = np.zeros((len(texts), len(model.landmarks)), np.float32)
    if not len(hashes):
        return features
    data, text = LOWER[texts.data], np.repeat(np.arange(len(texts)), np.diff(first))
    _, unique, number = np.unique(hashes, return_index=True, return_inverse=True)
    rows, owner = word_matrix(data, starts[unique], ends[unique])
    matches = model.matches(rows)
    best = np.maximum.reduceat(matches, np.flatnonzero(np.append(True, owner[1:] != owner[:-1])), axis=0)
    some = np.flatnonzero(best.any(1)[number])
    np.maximum.at(features, text[some], best[number[some]])

    spelled = spelled_out(texts, data, starts, ends, text)
    if spelled:
        letters = np.concatenate([data[s] for _, s in spelled])
        cuts = np.cumsum([0, *(len(s) for _, s in spelled)])
        rows, owner = word_matrix(letters, cuts[:-1], cuts[1:])
        np.maximum.at(features, np.array([t for t, _ in spelled])[owner], model.matches(rows))
    return features


def spelled_out(texts: Texts, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                text: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Runs of at least ``SHORTEST`` one-letter words: the text and the places of the letters."""
    single = np.concatenate([[False], (ends - starts == 1), [False]])
    joined = single[1:-1] & single[:-2]
    joined[1:] &= text[1:] == text[:-1]
    begin = np.flatnonzero(single[1:-1] & ~joined)
    size = np.diff(np.append(np.flatnonzero(~joined), len(starts)))[np.searchsorted(np.flatnonzero(~joined), begin)]
    return [(text[b], starts[b:b + n]) for b, n in zip(begin[size >= SHORTEST], size[size >= SHORTEST])]


def telling_parts(sample: DataFrame, least: float) -> DataFrame:
    """``part`` (``SHORTEST`` bytes) that words of at least ``least`` toxic texts have, and none of clean ones.

    ``found`` has the texts and words that the part is in.  ``sample`` has
    ``number``, ``label`` and ``words``.
    """
    framed = F.transform("words", lambda w: F.concat(F.lit(" "), w, F.lit(" ")).cast("binary"))
    starts = F.explode(F.sequence(F.lit(1), F.octet_length("word") - SHORTEST + 1)).alias("at")
    parts = (sample.select("number", "label", F.explode(framed).alias("word"))
             .where(F.octet_length("word") >= SHORTEST).select("*", starts)
             .select("number", "label", "word", F.substring("word", F.col("at"), F.lit(SHORTEST)).alias("part")))
    telling = (parts.groupBy("part").agg(F.min("label").alias("least"), F.countDistinct("number").alias("texts"))
               .where((F.col("least") == 1) & (F.col("texts") >= least)).select("part"))
    return (parts.where("label = 1").join(telling, "part")
            .groupBy("part").agg(F.collect_set(F.struct("number", "word")).alias("found")))


def choose_landmarks(parts: Iterable[tuple[bytes, Sequence[tuple[int, bytes]]]], count: int = LANDMARKS) -> list[bytes]:
    """Strings that single out toxic texts, those in most texts first.

    Each part of ``telling_parts`` grows while it stays in most of the texts
    that it was in.  Parts whose words have a chosen landmark already are
    passed over.
    """
    held: dict[bytes, dict[int, set[bytes]]] = {}
    for part, found in parts:
        texts = held.setdefault(bytes(part), {})
        for text, word in found:
            texts.setdefault(text, set()).add(bytes(word))
    pieces = lambda word, size: {word[i:i + size] for i in range(len(word) - size + 1)}
    chosen = []
    for part in sorted(held, key=lambda g: (-len(held[g]), g)):
        texts, own = held[part], set().union(*held[part].values())
        if len(chosen) == count:
            break
        if 2 * sum(any(c in w for c in chosen) for w in own) > len(own):
            continue
        landmark = part
        while len(landmark) < LONGEST:
            longer = Counter(g for w in own for g in pieces(w, len(landmark) + 1) if landmark in g)
            grown = max(longer, key=lambda g: (longer[g], g), default=None)
            if grown is None or sum(any(grown in w for w in words) for words in texts.values()) < 0.8 * len(texts):
                break
            landmark = grown
        chosen.append(landmark)
    return chosen


def fit_margin(features: np.ndarray, labels: np.ndarray, rounds: int = 400, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, classes of equal weight), by accelerated descent."""
    sign = np.where(labels, 1.0, -1.0)
    weight = np.where(labels, 0.5 / max(labels.sum(), 1), 0.5 / max((~labels).sum(), 1))
    step = 1 / (2 * (weight[:, None] * features ** 2).sum() + penalty)
    w = ahead = np.zeros(features.shape[1])
    for k in range(rounds):
        slack = np.maximum(0, 1 - sign * (features @ ahead))
        new = ahead - step * (penalty * ahead - 2 * features.T @ (weight * sign * slack))
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w


def fit_probability(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over the margins (Platt's method, by Newton's steps)."""
    x = np.stack([margin, np.ones_like(margin)], 1)
    target = np.where(labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (p - target) + 1e-3 * beta
        beta = beta - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
    return float(beta[0]), float(beta[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str,
                    sample_toxic: int, sample_clean: int) -> DataFrame:
    """``number``, ``label`` and different ``words`` of at most so many different texts of each class.

    Texts are chosen by their hashes, so that only ids and hashes are joined
    with the labels and sorted; equal texts count once.
    """
    hashed = docs.where(F.col(text).isNotNull()).select(
        F.col(doc_id).alias("id"), F.xxhash64(text).alias("number"), F.col(text).alias("text"))
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    keys = stored(hashed.select("id", "number").join(known, "id")
                  .groupBy("number", "label").agg(F.min("id").alias("id")), "labelled-texts")
    take = lambda value, n: keys.where(F.col("label") == value).orderBy("number").limit(n)
    words = F.array_remove(F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")), "")
    chosen = F.broadcast(take(1, sample_toxic).union(take(0, sample_clean)))
    return stored(hashed.join(chosen, ["id", "number"]).dropDuplicates(["number", "label"])
                  .select("number", "label", words.alias("words")), "labelled-sample")


def train_toxicity(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", sample_toxic: int = SAMPLE_TOXIC,
                   sample_clean: int = SAMPLE_CLEAN) -> ToxicityModel:
    """Learn from the texts that ``labels`` has ids of: 1 is toxic, 0 is not.

    Rows with a null text, id or label are left out.  At most
    ``sample_toxic`` and ``sample_clean`` different texts are used, chosen by a
    hash of the text so that order and layout of the table don't matter.  The
    driver gets only parts of words that tell the classes apart, and the
    sample's matches with the landmarks.  With texts of one class only, or
    none, the model gives every text the share of toxic ones.
    """
    sample = labelled_sample(docs, labels, doc_id, text, label, sample_toxic, sample_clean)
    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    found = telling_parts(sample, max(LEAST_TEXTS, LEAST_SHARE * toxic)).toLocalIterator()
    landmarks = choose_landmarks(found) if toxic else []
    share = (toxic + 1) / (toxic + clean + 2)
    blank = ToxicityModel(tuple(landmarks), np.zeros(len(landmarks) + 1), 0.0, float(np.log(share / (1 - share))))
    if not landmarks or not clean:
        return ToxicityModel((b"    ",), np.zeros(2), 0.0, blank.offset)

    def match(batches):
        for batch in batches:
            for texts in text_chunks(batch.column(2), CHUNK_BYTES):
                found = text_features(texts, blank)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(texts.first, len(texts)) for i in (0, 1)]
                    + [pa.array(list(found), pa.list_(pa.float32()))], ["number", "label", "found"])

    matched = (sample.select("number", "label", F.array_join(F.array_sort("words"), " "))
               .mapInArrow(match, "number long, label int, found array<float>").toArrow().sort_by("number"))
    labels = matched["label"].to_numpy() == 1
    features = matched["found"].combine_chunks().flatten().to_numpy().reshape(len(labels), -1)
    between = nystrom_map(blank)
    mapped = with_constant(features @ between)
    plane = fit_margin(mapped, labels)
    slope, offset = fit_probability(mapped @ plane, labels)
    return ToxicityModel(tuple(landmarks), np.append(between @ plane[:-1], plane[-1]), slope, offset)


def with_constant(features: np.ndarray) -> np.ndarray:
    return np.append(features, np.ones((len(features), 1)), axis=1)


def nystrom_map(model: ToxicityModel) -> np.ndarray:
    """The inverse square root of the landmarks' kernel matrix."""
    rows = np.zeros((len(model.landmarks), LONGEST), np.uint8)
    for i, landmark in enumerate(model.landmarks):
        rows[i, :len(landmark)] = np.frombuffer(landmark, np.uint8)
    kernel = np.stack([subsequence_kernel(rows, x) for x in model.landmarks], 1).astype(float)
    scale = np.sqrt(np.diag(kernel))
    values, vectors = np.linalg.eigh(kernel / scale / scale[:, None])
    return vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, doc_id: str = "doc_id", text: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """One row per text: its id, ``score`` (0 to 1) and ``predicted`` (1 from the threshold on).

    Null and empty texts are scored as texts without any match.
    """
    def score(batches):
        for batch in batches:
            for texts in text_chunks(batch.column(1), CHUNK_BYTES):
                p = model.probability(with_constant(text_features(texts, model)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)),
                                                  pa.array(p, pa.float64())], ["_id", "score"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    scored = docs.select(F.col(doc_id).alias("_id"), text).mapInArrow(score, f"_id {id_type}, score double")
    return scored.select(F.col("_id").alias(doc_id), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def fold(doc_id: Column, folds: int) -> Column:
    """A fold number from an id's CRC-32 as text."""
    return F.crc32(doc_id.cast("string")) % folds
