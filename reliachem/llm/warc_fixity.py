"""Merkle fixity audit of web archives: find what differs between two replicas.

The records of an archive are hashed in the order of their offsets.  A node of its tree
covers a range of offsets and hashes the nodes of the smaller ranges in it; ranges grow
by a fixed factor from level to level.  Two replicas with the same root are the same.
Otherwise only the children of nodes that differ are compared, down to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliachem.session import new_work_dir

#: Bytes of an archive below one lowest node, and lower nodes below each higher one.
RANGE_BYTES = 1 << 20
FANOUT = 16


def hash_records(records: DataFrame) -> DataFrame:
    """Digest of each record of (``archive``, ``offset``, ``record``); several at one offset count as one.

    A null record has a digest of its own, unlike that of an empty one.
    """
    digest = F.coalesce(F.sha2("record", 256), F.lit("null"))
    size = F.coalesce(F.octet_length("record"), F.lit(0))
    hashed = records.select("archive", F.col("offset").cast("long").alias("place"), digest.alias("digest"), size.cast("long").alias("size"))
    whole = hashed.groupBy("archive", "place").agg(F.sort_array(F.collect_list("digest")).alias("all"), F.sum("size").alias("size"))
    return whole.select("archive", "place", F.when(F.size("all") == 1, F.col("all")[0]).otherwise(F.sha2(F.concat_ws(",", "all"), 256)).alias("digest"), "size")


def _above(nodes: DataFrame, width: int) -> DataFrame:
    """Hash the nodes in each range of ``width`` places, in order and with their places."""
    children = F.sort_array(F.collect_list(F.struct("place", "digest")))
    listed = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["place"], c["digest"])), ",")
    return nodes.groupBy("archive", F.floor(F.col("place") / width).alias("place")).agg(F.sha2(listed, 256).alias("digest"))


def build_tree(records: DataFrame, height: int) -> list[str]:
    """Write the levels of all archives' trees, records first and roots last; returns their folders."""
    spark = records.sparkSession
    root = new_work_dir(spark, "fixity")
    levels = [f"{root}/level-{k}" for k in range(height + 2)]
    hash_records(records).write.parquet(levels[0])
    for k, (below, level) in enumerate(zip(levels, levels[1:], strict=False)):
        _above(spark.read.parquet(below), RANGE_BYTES if k == 0 else FANOUT).write.parquet(level)
    return levels


def _height(*tables: DataFrame) -> int:
    """Levels of ranges until one holds the largest offset."""
    most = max(t.agg(F.max("offset")).first()[0] or 0 for t in tables) // RANGE_BYTES
    height = 0
    while most:
        most, height = most // FANOUT, height + 1
    return height


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    """Places whose digests aren't the same, or that one side lacks."""
    a = a.select("archive", "place", F.col("digest").alias("digest_a"), *[F.col(c).alias("size_a") for c in a.columns if c == "size"])
    b = b.select("archive", "place", F.col("digest").alias("digest_b"), *[F.col(c).alias("size_b") for c in b.columns if c == "size"])
    return a.join(b, ["archive", "place"], "full").where(~F.col("digest_a").eqNullSafe(F.col("digest_b")))


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Locate the records in which two replicas differ.

    Both tables have ``archive`` (string), ``offset`` (bytes from its start) and ``record``
    (bytes or text); rows without archive or offset are ignored.  Returns a row for each
    record that differs: ``archive``, ``offset``, ``fault`` (``changed``, ``missing`` in the
    replica or ``extra`` there), both digests and both sizes.  Equal replicas, and two
    empty ones, give no rows.
    """
    spark = primary.sparkSession
    sides = [t.where("archive IS NOT NULL AND offset IS NOT NULL") for t in (primary, replica)]
    height = _height(*sides)
    trees = [build_tree(t, height) for t in sides]
    width, suspects = FANOUT, None
    for k in range(height + 1, -1, -1):
        level = [spark.read.parquet(tree[k]) for tree in trees]
        if suspects is not None:
            width = RANGE_BYTES if k == 0 else FANOUT
            inside = suspects.select("archive", F.col("place").alias("above"))
            parent = F.floor(F.col("place") / width)
            level = [n.withColumn("above", parent).join(inside, ["archive", "above"], "left_semi").drop("above") for n in level]
        suspects = _differing(*level)
        if k:
            suspects = suspects.checkpoint()
    fault = F.when(F.col("digest_b").isNull(), "missing").when(F.col("digest_a").isNull(), "extra").otherwise("changed")
    return suspects.select("archive", F.col("place").alias("offset"), fault.alias("fault"), "digest_a", "digest_b", "size_a", "size_b")
