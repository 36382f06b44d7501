"""A reproducible shuffle into shards: a Feistel permutation of global row numbers.

Rows are numbered without gaps in the order of a hash of their content, whatever the
files or partitions they come from.  A keyed Feistel network permutes the smallest
square that holds all numbers; a value outside the range is permuted again until it is
inside (cycle walking), which keeps the map one-to-one.  Shard and slot are the
remainder and the quotient of the new number, so each can be computed from the other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliachem.sources.tables import read_table

#: Hash ranges in which rows are numbered side by side.
RANGES = 4096
ROUNDS = 4


def _feistel(number: Column, side: int, seed: int) -> Column:
    """Permute the numbers below ``side * side``."""
    left, right = F.floor(number / side).cast("long"), number % side
    for k in range(ROUNDS):
        left, right = right, (left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(k)), F.lit(side))) % side
    return left * side + right


def permute(number: Column, n_rows: int, seed: int) -> Column:
    """Map the numbers 0 to ``n_rows - 1`` one-to-one onto themselves, in an order that ``seed`` decides.

    At most ``side * side - n_rows`` values lie outside the range, so a walk is no longer.
    """
    side = max(1, math.isqrt(max(n_rows - 1, 0)) + 1)
    once = _feistel(number, side, seed)
    if side * side == n_rows:
        return once
    steps = F.sequence(F.lit(1), F.lit(side * side - n_rows))
    walk = F.aggregate(steps, once, lambda at, _: F.when(at < n_rows, at).otherwise(_feistel(at, side, seed)))
    return F.when(once < n_rows, once).otherwise(walk)


def number_rows(rows: DataFrame) -> DataFrame:
    """Number all rows from 0 without gaps, in the order of a hash of all columns (``__number``).

    Equal rows are counted before the shuffle and spread out after it, so any
    number of them is one row in between.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    order = F.xxhash64(*columns)
    counted = rows.groupBy(*columns).agg(F.count("*").alias("__n")).withColumn("__order", order)
    counted = counted.withColumn("__range", F.shiftrightunsigned("__order", 52).cast("int"))
    totals = rows.groupBy(F.shiftrightunsigned(order, 52).cast("int").alias("__range")).agg(F.count("*").alias("__total"))
    before = F.sum("__total").over(Window.orderBy("__range")) - F.col("__total")  # at most RANGES rows
    inside = F.sum("__n").over(Window.partitionBy("__range").orderBy("__order", *columns)) - F.col("__n")
    first = counted.withColumn("__inside", inside).join(F.broadcast(totals.select("__range", before.alias("__before"))), "__range")
    at = F.col("__before") + F.col("__inside")
    return first.select(*columns, F.explode(F.sequence(at, at + F.col("__n") - 1)).alias("__number"))


def deal_into_shards(docs: DataFrame, n_shards: int, *, seed: int = 17) -> DataFrame:
    """Shuffle documents into ``n_shards`` shards whose row counts differ by one at most.

    Returns every row of ``docs`` with all its columns, and ``shard`` and ``slot`` (its
    place there, from 0 without gaps); columns of these names are replaced.  Equal rows
    get places of their own.  The same rows and seed give the same result however they
    are stored.
    """
    rows = docs.drop("shard", "slot")
    place = number_rows(rows).withColumn("__place", permute(F.col("__number"), docs.count(), seed))
    return place.select(
        *[F.col(f"`{c}`") for c in rows.columns], (F.col("__place") % n_shards).cast("int").alias("shard"),
        F.floor(F.col("__place") / n_shards).cast("long").alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts, in shuffled order: size (UTF-8 bytes plus 1) and checksum of each text, and its place."""
    dealt = deal_into_shards(read_table(spark, base_dir, "documents"), 16)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
