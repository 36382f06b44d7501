"""A quality classifier by nearest-neighbour voting in a latent-semantic space.

A text is counted as hashed three-byte pieces and by how often its words repeat.  A
singular value decomposition of a bounded sample of labelled texts gives the latent
axes.  The sample's vectors are broadcast; every document is compared with all of
them, block by block, and its nearest ones vote with the weight of their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliachem.llm.word_hashes import SPACED, hash_words, row_slices
from reliachem.session import ship_package
from reliachem.sources.tables import read_table

PIECES = 1024
#: Classes of the share of different words, each a feature of its own.
REPEATS = 10
BLOCK_ROWS = 512


def text_features(column: pa.Array) -> np.ndarray:
    """Counts of hashed pieces (damped), and the class of the share of different words, one row per text."""
    column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    features = np.zeros((len(column), PIECES + REPEATS), np.float32)
    words = hash_words(column, SPACED)
    for row, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist(), strict=False)):
        counts = np.zeros(PIECES, np.int64)
        for at in range(a, b - 2, 1 << 20):
            piece = data[at : min(b, at + (1 << 20) + 2)].astype(np.uint32)
            code = (piece[:-2] * np.uint32(0x9E3779B1) ^ piece[1:-1] * np.uint32(0x85EBCA6B) ^ piece[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(22)
            counts += np.bincount(code, minlength=PIECES)
        features[row, :PIECES] = np.sqrt(counts / max(1, b - a))
        own = np.sort(words.hashes[words.offsets[row] : words.offsets[row + 1]])
        if len(own):
            share = (1 + np.count_nonzero(own[1:] != own[:-1])) / len(own) * min(1.0, 0.5 + len(own) / 2000)  # long texts repeat more
            features[row, PIECES + min(REPEATS - 1, int(share * REPEATS))] = 0.3
    return features


@dataclass
class Voters:
    """Latent axes, and the unit vectors and labels of the sample."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, features: np.ndarray) -> np.ndarray:
        latent = (features - self.mean) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The neighbours' mean label, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(features), 0.5)
        near = self.project(features) @ self.vectors.T
        n = min(self.neighbours, near.shape[1])
        least = np.partition(near, near.shape[1] - n, axis=1)[:, near.shape[1] - n]
        weight = np.where(near >= least[:, None], np.maximum(near, 1e-3), 0) ** 8
        return (weight @ self.labels) / weight.sum(axis=1)


def fit_voters(labelled: DataFrame, *, sample: int = 4_000, axes: int = 64, neighbours: int = 25) -> Voters:
    """Fit on at most ``sample`` rows of (``text``, ``label``), chosen by a hash of the text.

    Only feature vectors of that bounded sample reach the driver.  Without any row,
    every score is 0.5.
    """
    ship_package(labelled.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 0):
                found = [x.astype(np.float16).tobytes() for x in text_features(part.column(0))]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), part.column(1)], ["features", "label"])

    chosen = labelled.select(F.col("text").cast("string"), F.col("label").cast("double")).where("text IS NOT NULL AND label IS NOT NULL")
    rows = chosen.orderBy(F.xxhash64("text"), "label").limit(sample).mapInArrow(describe, "features binary, label double").collect()
    if not rows:
        return Voters(np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0), neighbours)
    features = np.stack([np.frombuffer(r.features, np.float16) for r in rows]).astype(np.float32)
    mean = features.mean(axis=0)
    spread = features.T @ features - len(features) * np.outer(mean, mean)
    _, vectors = np.linalg.eigh(spread)  # the right singular vectors, largest last
    voters = Voters(mean, np.ascontiguousarray(vectors[:, -axes:]).astype(np.float32), np.zeros((0, 0)), np.array([r.label for r in rows], np.float32), neighbours)
    voters.vectors = voters.project(features)
    return voters


def score_documents(docs: DataFrame, voters: Voters, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col`` (0 to 1) to every row; a column of that name is replaced.

    A null text scores like an empty one.
    """
    ship_package(docs.sparkSession)
    keep = [c for c in docs.columns if c != score_col]
    shared = docs.sparkSession.sparkContext.broadcast(voters)
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("__text"))
    schema = rows.drop("__text").withColumn(score_col, F.lit(0.0)).schema

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, len(keep)):
                for at in range(0, len(part), BLOCK_ROWS):
                    block = part.slice(at, BLOCK_ROWS)
                    score = shared.value.score(text_features(block.column(len(keep))))
                    yield pa.RecordBatch.from_arrays([*block.columns[:-1], pa.array(score.astype(np.float64))], schema.names)

    return rows.mapInArrow(vote, schema)


def held_out(doc_id) -> F.Column:
    """Documents whose labels are never learnt: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def quality_voters(spark: SparkSession, base_dir: str) -> Voters:
    """Voters for ``labels.quality``, from documents that aren't held out; contradicting labels are averaged."""
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.avg("quality").alias("label"))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text").where(~held_out(F.col("doc_id")))
    few = labels.where("label IS NOT NULL").orderBy(F.xxhash64("doc_id")).limit(4_000)
    return fit_voters(docs.join(few, "doc_id"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to keep."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, quality_voters(spark, base_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
