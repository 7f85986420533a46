"""Hard negatives: vectors of other labels that score nearly as high with an anchor as its own label's.

The anchors of a block are joined by a minimum spanning tree.  A vector's score
with one anchor bounds its score with the next one in the tree: the two differ
by at most the length of the edge times the vector's norm.  Only vectors whose
bounds reach into the window that an anchor looks for are scored again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.storage import stored

#: Anchors of one spanning tree, and vectors that a task compares with them at once.
ANCHORS, VECTORS = 512, 8192


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy()
    return out


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """Each point with its parent, which comes before it, and their distance; the first has itself."""
    points = points.astype(float)
    distance, parent = np.full(len(points), np.inf), np.zeros(len(points), int)
    outside = np.ones(len(points), bool)
    tree, new = [(0, 0, 0.0)], 0
    for _ in range(len(points) - 1):
        outside[new] = False
        here = np.sqrt(((points - points[new]) ** 2).sum(1))
        closer = here < distance
        distance[closer], parent[closer] = here[closer], new
        new = int(np.where(outside, distance, np.inf).argmin())
        tree.append((new, int(parent[new]), float(distance[new])))
    return tree


def bounded_scores(anchors: np.ndarray, vectors: np.ndarray,
                   wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]):
    """Yield each anchor's number with the vectors it wants and their exact scores.

    ``wanted(anchor, low, high)`` marks the vectors whose score, which lies
    between ``low`` and ``high``, has to be known.
    """
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    exact = np.float64 if largest < 2 ** 53 else np.int64  # doubles hold whole numbers up to there, and are faster
    left, right = anchors.astype(exact), vectors.astype(exact)
    norms = np.sqrt((vectors.astype(float) ** 2).sum(1)) * (1 + 1e-9)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor, parent, edge in spanning_tree(anchors):
        if anchor == parent:
            low = high = (right @ left[anchor]).astype(float)
        else:
            reach = edge * norms + 1e-6 * (1 + np.abs(bounds[parent][0]))
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
        rows = np.flatnonzero(wanted(anchor, low, high))
        scores = right[rows] @ left[anchor]
        low, high = low.copy(), high.copy()
        low[rows] = high[rows] = scores
        bounds[anchor] = low, high
        yield anchor, rows, scores.astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """The places of the highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:count]


def compared(vectors: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """Run ``search(anchor rows, vector rows)`` for each block of anchors with each block of vectors."""
    blocks = vectors.agg(F.max("block")).first()[0] or 0
    groups = anchors.agg(F.max("tree")).first()[0] or 0
    left = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks))))
    right = vectors.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(groups))))

    def run(some, others):
        if len(some) and len(others):
            some, others = some.combine_chunks().sort_by("id"), others.combine_chunks()
            return search(some, others)
        return empty

    empty = pa.table({name: pa.array([], pa.int64()) for name in (c.split()[0] for c in schema.split(", "))})
    return left.groupBy("block", "tree").cogroup(right.groupBy("block", "tree")).applyInArrow(run, schema)


def unpacked(some: pa.Table, others: pa.Table):
    lists = [t.column("vector").combine_chunks() for t in (some, others)]
    lists = [v.chunk(0) if isinstance(v, pa.ChunkedArray) else v for v in lists]
    width = max(int(np.diff(v.offsets.to_numpy()).max()) for v in lists)
    columns = [t.column(c).to_numpy() for t in (some, others) for c in ("id", "label")]
    return *(matrix(v, width) for v in lists), *columns


def find_positives(vectors: DataFrame, anchors: DataFrame, count: int) -> DataFrame:
    """The ``count`` best other vectors of each anchor's label: ``id``, ``positive_id`` and ``positive_score``."""
    def search(some, others):
        points, rows, ids, labels, other_ids, other_labels = unpacked(some, others)

        def wanted(anchor, low, high):
            same = (other_labels == labels[anchor]) & (other_ids != ids[anchor])
            if same.sum() > count:  # what can't reach the fifth best needs no score
                same &= high >= np.partition(low[same], -count)[-count]
            return same

        found = []
        for anchor, places, scores in bounded_scores(points, rows, wanted):
            top = best(scores, other_ids[places], count)
            found.append((np.full(len(top), ids[anchor]), other_ids[places][top], scores[top]))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["id", "positive_id", "positive_score"])

    return highest(compared(vectors, anchors, search, "id long, positive_id long, positive_score long"),
                   ["id"], "positive", count)


def find_negatives(vectors: DataFrame, anchors: DataFrame, count: int, percent: int) -> DataFrame:
    """For each anchor and each of its ``positives``, the best vectors of other labels in the window below it."""
    def search(some, others):
        points, rows, ids, labels, other_ids, other_labels = unpacked(some, others)
        positives = some.column("positives").to_pylist()

        def wanted(anchor, low, high):
            highest = [p["positive_score"] for p in positives[anchor]]
            return (other_labels != labels[anchor]) & (low <= max(highest)) & (100 * high >= percent * min(highest))

        found = [(np.zeros(0, np.int64),) * 5]
        for anchor, places, scores in bounded_scores(points, rows, wanted):
            order = best(scores, other_ids[places], len(scores))
            scores, names = scores[order], other_ids[places][order]
            for positive in positives[anchor]:
                limit = positive["positive_score"]
                top = np.flatnonzero((scores <= limit) & (100 * scores >= percent * limit))[:count]
                same = [np.full(len(top), v) for v in (ids[anchor], positive["positive_id"], limit)]
                found.append((*same, names[top], scores[top]))
        names = ["id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table([np.concatenate(c) for c in zip(*found)], names=names)

    schema = "id long, positive_id long, positive_score long, negative_id long, negative_score long"
    return highest(compared(vectors, anchors, search, schema), ["id", "positive_id"], "negative", count)


def highest(rows: DataFrame, key: list[str], kind: str, count: int) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor, *, vec_id: str = "vec_id", label: str = "label",
                        vector: str = "vector", positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores, for the rows that ``is_anchor`` marks.

    ``vector`` holds whole numbers; a score is an inner product, higher comes
    first, and ties go to the smaller id.  Each anchor is compared with its
    ``positives`` best other rows of the same label.  For each of these, the
    ``negatives`` best rows of other labels are returned that score at most as
    high as the positive and at least ``percent`` of it.

    Rows without id, label or vector take no part.  Of rows that share an id,
    the one with the smallest label and vector does.  Shorter vectors count
    as if they ended in zeros.  Scores must fit 64 bits.

    Every vector is compared with every anchor, in blocks of bounded size.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).cast("array<long>").alias("vector"), is_anchor.alias("anchor"))
    rows = rows.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = stored(rows, "vectors")
    n, chosen = rows.agg(F.count("*"), F.count_if("anchor")).first()

    def dealt(size, all_):
        return F.pmod(F.xxhash64("id"), F.lit(all_ // size + 1)).cast("int")

    anchors = rows.where("anchor").select("id", "label", "vector", dealt(ANCHORS, chosen).alias("tree"))
    rows = rows.select("id", "label", "vector", dealt(VECTORS, n).alias("block"))
    near = find_positives(rows, anchors, positives)
    near = near.groupBy("id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = stored(anchors.join(near, "id"), "anchors")
    found = find_negatives(rows, with_positives, negatives, percent)
    return found.select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
