"""Mine hard negatives by exact inner products, ruling out rows by their coordinates.

Rows are dealt into blocks.  Inside one, they lie in buckets of similar length, and each
bucket has its unit vectors' coordinates in sorted lists.  To reach a score, a vector must
point near the anchor, so each of its coordinates must lie in a range around the anchor's.
The ranges of the anchor's few largest coordinates are looked up and intersected, and
only the rows in all of them are multiplied out.  The score to reach rises as better rows
are found, longest vectors first.

Anchors meet the rows twice: first to find the positives of each, then the negatives that
score within a share of each positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliachem.session import checkpoint_root

#: Rows of a block, anchors that meet it at once, and rows of a bucket.
BLOCK_ROWS = 32_768
BLOCK_ANCHORS = 4_096
BUCKET_ROWS = 4_096
#: Coordinates of an anchor, largest first, that rule out rows.
FOCUS = 4


@dataclass
class Bucket:
    """Rows of similar length, with each coordinate of their unit vectors in ascending order."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    shortest: float
    longest: float
    units: np.ndarray
    order: np.ndarray
    sorted: np.ndarray

    def candidates(self, anchor: np.ndarray, length: float, least: int) -> np.ndarray | slice:
        """Rows whose score with the anchor may be ``least`` or more."""
        bound = self.longest if least > 0 else self.shortest
        if length * bound == 0:
            return slice(None) if least <= 0 else slice(0)
        cosine = least / (length * bound)
        if cosine > 1 + 1e-9:
            return slice(0)
        turn = np.arccos(np.clip(cosine, -1, 1))
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        angle = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(np.pi, angle + turn)) - 1e-9, np.cos(np.maximum(0, angle - turn)) + 1e-9
        spans = [np.searchsorted(self.sorted[f], (a, b)) for f, a, b in zip(focus, low, high, strict=True)]
        k = int(np.argmin([b - a for a, b in spans]))
        if spans[k][1] - spans[k][0] > 0.9 * len(self.ids):
            return slice(None)
        rows = self.order[focus[k]][spans[k][0] : spans[k][1]]
        near = self.units[rows[:, None], focus]
        return rows[((near >= low) & (near <= high)).all(axis=1)]


def build_buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """Cut rows into buckets, longest first; within one, the shortest has nine tenths of the longest's length or more."""
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    by_length = np.argsort(-lengths, kind="stable")
    found, at = [], 0
    while at < len(ids):
        near = int(np.searchsorted(-lengths[by_length], -0.9 * lengths[by_length[at]], "right"))
        rows = by_length[at : min(near, at + BUCKET_ROWS)]
        units = vectors[rows] / np.maximum(lengths[rows], 1e-300)[:, None]
        order = np.argsort(units, axis=0).T
        found.append(Bucket(
            ids[rows], labels[rows], vectors[rows], lengths[rows[-1]], lengths[rows[0]], units, order, np.take_along_axis(units.T, order, axis=1)))
        at += len(rows)
    return found


def best_rows(
    buckets: list[Bucket], anchor_id: int, vector: np.ndarray, label: int, same: bool, least: np.ndarray, most: np.ndarray, n: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each range of scores, the ids and scores of its ``n`` best rows with the same label, or with another."""
    length = float(np.sqrt((vector.astype(float) ** 2).sum()))
    kept = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in least]
    reach = least.copy()
    for bucket in buckets:
        rows = bucket.candidates(vector, length, int(reach.min()))
        ids, scores = bucket.ids[rows], bucket.vectors[rows] @ vector
        fit = (bucket.labels[rows] == label) == same
        fit &= (ids != anchor_id) & (scores >= reach.min())
        ids, scores = ids[fit], scores[fit]
        for k, (old_ids, old_scores) in enumerate(kept):
            inside = (scores >= reach[k]) & (scores <= most[k])
            if inside.any():
                new_ids, new_scores = np.concatenate([old_ids, ids[inside]]), np.concatenate([old_scores, scores[inside]])
                best = np.lexsort((new_ids, -new_scores))[:n]
                kept[k] = new_ids[best], new_scores[best]
                if len(best) == n:
                    reach[k] = max(reach[k], new_scores[best[-1]])
    yield from ((k, *rows) for k, rows in enumerate(kept))


def _matrix(column: pa.ChunkedArray, n: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(n, -1)


def search(rows: DataFrame, anchors: DataFrame, same: bool, n: int, blocks: tuple[int, int]) -> DataFrame:
    """The ``n`` best partners of each anchor in each of its ranges of scores, over all rows.

    ``anchors`` has ``anchor`` (a number of its own), ``vec_id``, ``label``, ``vector`` and
    arrays ``least`` and ``most``.  Returns ``anchor``, ``place`` (the range's number),
    ``partner``, ``score`` and ``rank`` from 1.
    """
    n_rows, n_anchors = blocks
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    size = F.size("vector").alias("size")  # vectors of different sizes have no inner product
    rows = rows.select(size, F.pmod(F.xxhash64("vec_id"), F.lit(n_rows)).cast("int").alias("block"), every(n_anchors).alias("part"), "vec_id", "label", "vector")
    anchors = anchors.select(
        size, every(n_rows).alias("block"), F.pmod(F.xxhash64("anchor"), F.lit(n_anchors)).cast("int").alias("part"), "anchor", "least", "most",
        *[F.col(c).alias(f"own_{c}") for c in ("vec_id", "label", "vector")])

    def meet(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = [(np.empty(0, np.int64),) * 4]
        if len(anchors) and len(rows):
            buckets = build_buckets(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"), len(rows)))
            vectors = _matrix(anchors.column("own_vector"), len(anchors))
            names = ("anchor", "own_vec_id", "own_label", "least", "most")
            for vector, (anchor, own, label, least, most) in zip(vectors, zip(*(anchors.column(c).to_pylist() for c in names), strict=True), strict=True):
                for place, ids, scores in best_rows(buckets, own, vector, label, same, np.array(least), np.array(most), n):
                    found.append((np.full(len(ids), anchor), np.full(len(ids), place), ids, scores))
        return pa.table([np.concatenate(x) for x in zip(*found, strict=True)], names=["anchor", "place", "partner", "score"])

    key = ["size", "block", "part"]
    met = anchors.groupBy(key).cogroup(rows.groupBy(key)).applyInArrow(meet, "anchor long, place long, partner long, score long")
    best_first = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "partner")
    return met.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", scale: float = 256.0,
) -> DataFrame:
    """For each anchor and each of its nearest rows with its label, find the nearest rows of other labels that are well below.

    Vectors become whole numbers (times ``scale``, rounded down), so scores, their inner
    products, are exact; they must fit 64 bits.  A negative scores from ``least_percent``
    to ``most_percent`` of the positive.  ``is_anchor`` is a condition on the columns of
    ``rows``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Ties go by smaller id.  Rows take no part
    if their id, label or vector is null, or a component is null, NaN or infinite.  Rows
    with the id of an anchor are never its partners; vectors of other sizes aren't either.
    Repeated rows are partners of their own, but equal anchors count once.
    """
    checkpoint_root(rows.sparkSession)
    components = F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double"))
    whole = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(whole & F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{label_col}`").cast("long").alias("label"),
        F.transform(components, lambda x: F.floor(x * scale)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).checkpoint()
    anchors = rows.where("is_anchor").drop("is_anchor").distinct().withColumn("anchor", F.monotonically_increasing_id()).checkpoint()
    rows = rows.drop("is_anchor")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS)), max(1, -(-anchors.count() // BLOCK_ANCHORS))

    any_score = [F.array(F.lit(x).cast("long")) for x in (-(1 << 62), 1 << 62)]
    near = search(rows, anchors.withColumn("least", any_score[0]).withColumn("most", any_score[1]), True, positives, blocks).select(
        "anchor", (F.col("rank") - 1).alias("place"), F.col("partner").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    hundredth = lambda x: F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))  # rounded down
    ranges = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("positives")).select(
        "anchor", F.transform("positives", lambda p: -hundredth(-p["positive_score"] * least_percent)).alias("least"),
        F.transform("positives", lambda p: hundredth(p["positive_score"] * most_percent)).alias("most"))
    found = search(rows, anchors.join(ranges, "anchor"), False, negatives, blocks)
    return found.join(near, ["anchor", "place"]).join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("partner").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
