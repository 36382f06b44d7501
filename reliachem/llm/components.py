"""Connected components of a graph given as an edge table, by alternating star steps.

Each round hangs every node's larger neighbours, then its smaller ones, below the
smallest node around it.  Rounds grow with the logarithm of the graph's width; each
is written to the session's checkpoint folder, and no node list leaves the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type


def _directed(edges: DataFrame, child, parent) -> DataFrame:
    return edges.select(child.alias("child"), parent.alias("parent")).where("child > parent").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("parent", "child"))
    least = both.groupBy("child").agg(F.min("parent").alias("least"))
    least = least.select("child", F.least("child", "least").alias("least"))
    return _directed(both.join(least, "child").where("parent > child"), F.col("parent"), F.col("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("child").agg(F.min("parent").alias("least"))
    joined = edges.join(least, "child")
    return _directed(joined.select("parent", "least").union(least.select("child", "least")), F.col("parent"), F.col("least"))


def _thinned(edges: DataFrame) -> DataFrame:
    """Within each partition, replace its edges by as few that connect the same nodes."""

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def top(node):
            while above[node] != node:
                above[node] = node = above[above[node]]
            return node

        for batch in batches:
            for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                above.setdefault(a, a)
                above.setdefault(b, b)
                a, b = top(a), top(b)
                above[max(a, b)] = min(a, b)
        hanging = [n for n in above if above[n] != n]
        yield pa.RecordBatch.from_arrays([pa.array(hanging, kind), pa.array(map(top, hanging), kind)], ["child", "parent"])

    kind = to_arrow_type(edges.schema["child"].dataType)
    return edges.mapInArrow(thin, edges.schema)


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node hangs below exactly one root."""
    own = edges.union(edges.select("parent", "parent"))
    return own.groupBy("child").agg(F.min("parent").alias("a"), F.max("parent").alias("b")).where("a != b").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node the smallest node of its component.

    ``edges`` has two columns of one orderable type.  Returns ``node`` and ``root``
    for every node that has an edge to another one; a graph without edges gives no
    rows.  Repeated edges, loops and edges in both directions count once; an edge
    with a null end is ignored.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = _thinned(_directed(edges, F.greatest(a, b), F.least(a, b))).checkpoint()
    while not _is_settled(edges):
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("root")).union(
        edges.select("parent", "parent").distinct()
    )
