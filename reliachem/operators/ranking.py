"""Exact ranks over very large groups without one-task windows.

A window partitioned only by a few keys (say repeat x class: 15 groups) puts
each group into a single task.  These helpers split every group into buckets
whose order agrees with the sort order, rank inside each bucket, and add the
bucket's offset (the row count of all earlier buckets, a tiny table).  The
result equals a plain ``row_number`` over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_rank(
    df: DataFrame,
    part_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    bucket: Column,
    rank_col: str = "rank",
) -> DataFrame:
    """0-based rank within ``part_cols`` by ``order_cols``.

    ``bucket`` must be monotone in the order: every row of a smaller bucket
    sorts before every row of a larger one (for example a hex prefix of the
    hash that leads the order, or a range bucket of the sort key).
    """
    parts = list(part_cols)
    b = "_rank_bucket"
    x = df.withColumn(b, bucket)
    local = Window.partitionBy(*parts, b).orderBy(*order_cols)
    x = x.withColumn("_local_rank", F.row_number().over(local) - 1)
    counts = x.groupBy(*parts, b).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, b, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        x.join(offsets, [*parts, b])
        .withColumn(rank_col, (F.col("_offset") + F.col("_local_rank")).cast("long"))
        .drop(b, "_local_rank", "_offset")
    )


def range_buckets(df: DataFrame, col: str, n_buckets: int = 64, accuracy: int = 10000) -> Column:
    """A bucket column monotone in ``col``, from approximate quantile cut points.

    Only ``n_buckets - 1`` cut points reach the driver; the bucket expression
    is a chain of comparisons that stays inside generated code.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.select(F.percentile_approx(col, probs, accuracy).alias("q")).first()["q"] or []
    cuts = sorted(set(cuts))
    expr = F.lit(len(cuts))
    for i in range(len(cuts) - 1, -1, -1):
        expr = F.when(F.col(col) <= F.lit(cuts[i]), F.lit(i)).otherwise(expr)
    return expr
