"""Choosing winners: best candidate per split, best split per repeat and overall.

Ties go to the earliest candidate or split.  Only finite losses compete; a
split whose candidates all failed keeps a row with a null winner and an
infinite loss, so failures stay visible instead of silently disappearing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliachem.functions.columns import is_finite

INF = float("inf")


def best_candidate(
    losses: DataFrame,
    group_keys: Sequence[str] = ("run_id", "split_idx"),
    candidate_col: str = "candidate_idx",
    loss_col: str = "log_loss",
) -> DataFrame:
    """Lowest finite loss per group, lowest candidate on a tie.

    ``min`` over a struct orders by loss first and candidate second, and
    skips the nulls that stand for non-finite losses.
    """
    keyed = F.when(is_finite(loss_col), F.struct(F.col(loss_col).alias("loss"), F.col(candidate_col).alias("cand")))
    return (
        losses.groupBy(*group_keys)
        .agg(F.min(keyed).alias("best"), F.count(F.lit(1)).alias("n_candidates"))
        .select(
            *group_keys,
            F.col("best.cand").alias("best_candidate_idx"),
            F.coalesce(F.col("best.loss"), F.lit(INF)).alias("best_validation_loss"),
            "n_candidates",
        )
    )


def best_split_per_repeat(best_per_split: DataFrame, run_col: str = "run_id") -> DataFrame:
    """Per run and repeat, the fold with the lowest winning loss; lowest fold on a tie."""
    key = F.struct("best_validation_loss", "fold", "split_idx", "best_candidate_idx")
    return (
        best_per_split.groupBy(run_col, "repeat")
        .agg(F.min(key).alias("b"))
        .select(
            run_col,
            "repeat",
            F.col("b.fold").alias("best_fold"),
            F.col("b.split_idx").alias("best_split_idx"),
            F.col("b.best_candidate_idx").alias("best_candidate_idx"),
            F.col("b.best_validation_loss").alias("best_validation_loss"),
        )
    )


def best_split_overall(best_per_split: DataFrame, run_cols: Sequence[str] = ("run_id", "model")) -> DataFrame:
    """Per run, the split with the lowest winning loss; lowest split on a tie."""
    key = F.struct("best_validation_loss", "split_idx", "repeat", "fold", "best_candidate_idx")
    return (
        best_per_split.groupBy(*run_cols)
        .agg(F.min(key).alias("b"))
        .select(
            *run_cols,
            F.col("b.split_idx").alias("best_split_idx"),
            F.col("b.repeat").alias("repeat"),
            F.col("b.fold").alias("fold"),
            F.col("b.best_candidate_idx").alias("best_candidate_idx"),
            F.col("b.best_validation_loss").alias("best_validation_loss"),
        )
    )


def patience_walk(
    steps: DataFrame,
    patience: int | None,
    run_col: str = "run_id",
    order_cols: Sequence[str] = ("split_idx", "candidate_idx"),
    loss_col: str = "validation_loss",
) -> DataFrame:
    """Where a search with patience stops and which step wins.

    The counter resets when a step is strictly better than every earlier
    finite loss and grows by one otherwise.  With the index of the last
    improvement known for every step (a running max), the counter at step i is
    ``i - last_improvement``, or ``i + 1`` before any improvement, so the whole
    walk is three window passes per run instead of a sequential loop.  Windows
    are partitioned by run; one run's steps are its splits times candidates.
    """
    order = list(order_cols)
    w = Window.partitionBy(run_col).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    finite_loss = F.when(is_finite(loss_col), F.col(loss_col))
    s = (
        steps.withColumn("step", F.row_number().over(w) - 1)
        .withColumn("prev_best", F.min(finite_loss).over(before))
        .withColumn(
            "improved",
            finite_loss.isNotNull() & (F.col("prev_best").isNull() | (finite_loss < F.col("prev_best"))),
        )
        .withColumn("last_improved", F.max(F.when(F.col("improved"), F.col("step"))).over(upto))
        .withColumn(
            "counter",
            F.when(F.col("last_improved").isNull(), F.col("step") + 1).otherwise(F.col("step") - F.col("last_improved")),
        )
    )
    if patience is None:
        stop = s.groupBy(run_col).agg(F.max("step").alias("stop_step"))
    else:
        stop = s.groupBy(run_col).agg(
            F.coalesce(F.min(F.when(F.col("counter") >= patience, F.col("step"))), F.max("step")).alias("stop_step")
        )
    walked = s.join(stop, run_col).where(F.col("step") <= F.col("stop_step"))
    # Improvements are strictly decreasing, so the smallest improving loss is
    # the last improvement before the stop.
    best_key = F.when(F.col("improved"), F.struct(F.col(loss_col).alias("loss"), F.col("step"), *[F.col(c) for c in order]))
    return walked.groupBy(run_col).agg(
        (F.max("step") + 1).cast("long").alias("n_steps_taken"),
        F.max_by(F.struct(*[F.col(c) for c in order]), F.col("step")).alias("stop"),
        F.min(best_key).alias("best"),
    ).select(
        run_col,
        "n_steps_taken",
        *[F.col(f"stop.{c}").alias(f"stop_{c}") for c in order],
        *[F.col(f"best.{c}").alias(f"best_{c}") for c in order],
        F.coalesce(F.col("best.loss"), F.lit(INF)).alias("best_validation_loss"),
    )
