"""Repeatable splits: stratified k-fold repeats, class-balanced validation
hold-outs and contiguous folds.

Assignments depend only on row ids and a seed, through MD5 digests of
``'<tag>:<seed>:...:<id>'``, so any engine that can compute MD5 reproduces
them, and re-running a job after a lost executor gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliachem.operators.ranking import bucketed_rank, range_buckets

ROLES = ("train", "validation", "test")


def _digest(*parts) -> F.Column:
    return F.md5(F.concat_ws(":", *parts))


def stratified_folds(
    rows: DataFrame,
    id_col: str = "substance_id",
    label_col: str = "label",
    seed: int = 42,
    n_folds: int = 5,
    n_repeats: int = 5,
    prefix_chars: int = 3,
) -> DataFrame:
    """Assign each row to one test fold per repeat, balanced by class.

    Within (repeat, label), rows are ranked by the digest of
    ``outer:<seed>:<repeat>:<id>`` (ties by id); with ``offset`` the number of
    rows of smaller labels, ``fold = (offset + rank) mod n_folds``.  Dealing
    consecutive ranks round-robin keeps fold sizes within one of each other,
    overall and per class.
    """
    base = rows.select(F.col(id_col).alias(id_col), F.col(label_col).alias("label"))
    reps = base.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(n_repeats - 1))))
    reps = reps.withColumn("_h", _digest(F.lit("outer"), F.lit(seed), F.col("repeat"), F.col(id_col)))
    ranked = bucketed_rank(
        reps, ["repeat", "label"], [F.col("_h"), F.col(id_col)], F.substring("_h", 1, prefix_chars)
    )
    counts = base.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    smaller = Window.orderBy("label").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("label", F.coalesce(F.sum("_n").over(smaller), F.lit(0)).alias("_offset"))
    fold = ((F.col("_offset") + F.col("rank")) % n_folds).cast("int")
    return ranked.join(offsets, "label").select(
        F.col("repeat").cast("int").alias("repeat"),
        id_col,
        F.col("label").cast("int").alias("label"),
        fold.alias("fold"),
        (F.col("repeat") * n_folds + fold).cast("int").alias("split_idx"),
    )


def validation_holdout(
    folds: DataFrame,
    id_col: str = "substance_id",
    seed: int = 42,
    share: float = 0.125,
    n_folds: int = 5,
    prefix_chars: int = 3,
) -> DataFrame:
    """Give each split its train, validation and test roles.

    Test rows of split s are its fold.  Of the n other rows, m = ceil(share n)
    become validation: class c gets floor(m n_c / n), and what is left goes
    one each to the classes with the largest remainders (smaller label first).
    Remainders are compared as exact integers ``(m n_c) mod n``.  Inside a
    class, the rows with the lowest digest of ``inner:<seed + s>:<id>`` go.
    """
    per_split = folds.withColumn("_f", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1)))).select(
        (F.col("repeat") * n_folds + F.col("_f")).cast("int").alias("split_idx"),
        id_col,
        "label",
        (F.col("fold") == F.col("_f")).alias("_is_test"),
    )
    rest = per_split.where(~F.col("_is_test"))
    class_n = rest.groupBy("split_idx", "label").agg(F.count(F.lit(1)).alias("n_c"))
    w_split = Window.partitionBy("split_idx")
    q = class_n.withColumn("n", F.sum("n_c").over(w_split))
    q = q.withColumn("m", F.ceil(F.col("n") * F.lit(share)).cast("long"))
    q = q.withColumn("base", F.floor(F.col("m") * F.col("n_c") / F.col("n")).cast("long"))
    q = q.withColumn("rem", (F.col("m") * F.col("n_c")) % F.col("n"))
    q = q.withColumn("left", F.col("m") - F.sum("base").over(w_split))
    order = Window.partitionBy("split_idx").orderBy(F.col("rem").desc(), F.col("label"))
    q = q.withColumn("quota", F.col("base") + F.when(F.row_number().over(order) <= F.col("left"), 1).otherwise(0))
    quotas = q.select("split_idx", "label", "quota")
    hashed = rest.withColumn(
        "_h", _digest(F.lit("inner"), F.col("split_idx") + F.lit(seed), F.col(id_col))
    )
    ranked = bucketed_rank(
        hashed, ["split_idx", "label"], [F.col("_h"), F.col(id_col)], F.substring("_h", 1, prefix_chars)
    )
    non_test = ranked.join(quotas, ["split_idx", "label"]).select(
        "split_idx",
        id_col,
        "label",
        F.when(F.col("rank") < F.col("quota"), F.lit("validation")).otherwise(F.lit("train")).alias("role"),
    )
    test = per_split.where(F.col("_is_test")).select("split_idx", id_col, "label", F.lit("test").alias("role"))
    return non_test.unionByName(test)


def contiguous_folds(rows: DataFrame, id_col: str = "substance_id", n_folds: int = 5, n_buckets: int = 64) -> DataFrame:
    """Unshuffled consecutive folds in id order; the first n mod k get one more row.

    The position of each row is an exact global rank computed from range
    buckets of the id, so no single task ever sorts the whole table.
    """
    ids = rows.select(id_col)
    n = ids.count()
    ranked = bucketed_rank(ids, [], [F.col(id_col)], range_buckets(ids, id_col, n_buckets), "position")
    size, extra = divmod(n, n_folds)
    big = F.lit(extra * (size + 1))
    pos = F.col("position")
    fold = F.when(pos < big, F.floor(pos / F.lit(size + 1))).otherwise(
        F.lit(extra) + F.floor((pos - big) / F.lit(max(size, 1)))
    )
    return ranked.select(id_col, "position", fold.cast("int").alias("fold"))
