"""Classification metrics over a predictions table, for any grouping keys.

A predictions table has one row per scored row with a true class, a predicted
class and an array of class probabilities in ascending label order.  Every
metric takes the grouping keys as a parameter, so a single pass scores all
runs, candidates, splits and roles at once; each is one shuffle with map-side
partial aggregation, never a loop over groups on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliachem.functions.columns import LOG_LOSS_EPS, clipped_neg_log

GROUP_KEYS = ["run_id", "candidate_idx", "split_idx", "role"]


def run_labels(
    preds: DataFrame,
    label_scope: Sequence[str] = ("run_id",),
    true_col: str = "true_class",
) -> DataFrame:
    """Distinct true labels per scope, with their 0-based ascending index.

    The result is tiny (scopes x classes); the window runs after ``distinct``
    so it only ever sees that small table.
    """
    scope = list(label_scope)
    labels = preds.select(*scope, F.col(true_col).alias("label")).distinct()
    w = Window.partitionBy(*scope).orderBy("label") if scope else Window.orderBy("label")
    return labels.withColumn("label_index", (F.row_number().over(w) - 1).cast("int"))


def log_loss(
    preds: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    label_scope: Sequence[str] = ("run_id",),
    true_col: str = "true_class",
    prob_col: str = "probabilities",
    eps: float = LOG_LOSS_EPS,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Mean of -ln p(true class) per group, p clipped to [eps, 1 - eps].

    ``labels`` (scope, label, label_index) says which array slot holds which
    label; by default it is derived from ``preds`` itself.
    """
    scope = list(label_scope)
    if labels is None:
        labels = run_labels(preds, scope, true_col)
    labels = labels.withColumnRenamed("label", true_col)
    scored = preds.join(labels, on=[*scope, true_col], how="inner")
    p_true = F.element_at(F.col(prob_col), F.col("label_index") + 1)
    return scored.groupBy(*keys).agg(F.avg(clipped_neg_log(p_true, eps)).alias("log_loss"))


def accuracy(
    preds: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    true_col: str = "true_class",
    pred_col: str = "predicted_class",
) -> DataFrame:
    """Row count, correct count and share correct per group."""
    correct = (F.col(pred_col) == F.col(true_col)).cast("long")
    return (
        preds.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(correct).alias("n_correct"))
        .withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))
    )


def confusion_counts(
    preds: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    true_col: str = "true_class",
    pred_col: str = "predicted_class",
) -> DataFrame:
    """tp, fp and fn per group and label, for labels that occur in the group.

    Each row contributes one (label, tp) entry when correct, and an fp entry
    for the predicted label plus an fn entry for the true label when wrong.
    """
    t, p = F.col(true_col), F.col(pred_col)
    hit = F.struct(t.alias("label"), F.lit(1).alias("tp"), F.lit(0).alias("fp"), F.lit(0).alias("fn"))
    fp = F.struct(p.alias("label"), F.lit(0).alias("tp"), F.lit(1).alias("fp"), F.lit(0).alias("fn"))
    fn = F.struct(t.alias("label"), F.lit(0).alias("tp"), F.lit(0).alias("fp"), F.lit(1).alias("fn"))
    parts = F.when(t == p, F.array(hit)).otherwise(F.array(fp, fn))
    return (
        preds.select(*keys, F.explode(parts).alias("c"))
        .groupBy(*keys, F.col("c.label").alias("label"))
        .agg(
            F.sum("c.tp").cast("long").alias("tp"),
            F.sum("c.fp").cast("long").alias("fp"),
            F.sum("c.fn").cast("long").alias("fn"),
        )
    )


def _ratio_or_zero(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def per_class_metrics(
    preds: DataFrame,
    keys: Sequence[str] = GROUP_KEYS,
    label_scope: Sequence[str] = ("run_id",),
    true_col: str = "true_class",
    pred_col: str = "predicted_class",
    labels: DataFrame | None = None,
) -> DataFrame:
    """Precision, recall and F1 of every label of the scope in every group.

    Labels come from the whole scope (by default the run), so a label absent
    from a group still gets a row of zeros.  A zero denominator gives 0.
    """
    scope = list(label_scope)
    counts = confusion_counts(preds, keys, true_col, pred_col)
    groups = preds.select(*keys).distinct()
    if labels is None:
        labels = run_labels(preds, scope, true_col)
    labels = labels.select(*scope, "label")
    grid = groups.join(labels, on=scope, how="inner")
    m = grid.join(counts, on=[*keys, "label"], how="left").fillna(0, subset=["tp", "fp", "fn"])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return m.select(
        *keys,
        F.col("label").cast("int").alias("label"),
        tp,
        fp,
        fn,
        (tp + fn).alias("support"),
        _ratio_or_zero(tp, tp + fp).alias("precision"),
        _ratio_or_zero(tp, tp + fn).alias("recall"),
        _ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def macro_metrics(per_class: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Unweighted mean over labels of precision, recall and F1."""
    return per_class.groupBy(*keys).agg(
        F.avg("precision").alias("avg_precision"),
        F.avg("recall").alias("avg_recall"),
        F.avg("f1").alias("macro_f1"),
    )


def weighted_f1(per_class: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """F1 weighted by each label's true count; the weights sum to the row count."""
    return per_class.groupBy(*keys).agg(
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1")
    )


# Largest number of labels the one-pass metrics unroll into conditional counts.
MAX_LABELS = 1000


def one_pass_metrics(
    preds: DataFrame,
    labels: DataFrame,
    keys: Sequence[str],
    label_scope: Sequence[str] = ("run_id",),
    true_col: str = "true_class",
    pred_col: str = "predicted_class",
    prob_col: str = "probabilities",
    eps: float = LOG_LOSS_EPS,
) -> tuple[DataFrame, DataFrame]:
    """Row count, accuracy, log loss and per-label metrics of every group from one scan.

    The rows are read once: a single aggregation per group counts rows,
    correct rows, the clipped log loss and, for every label, its true
    positives, false positives and false negatives.  The label list is tiny
    (scopes x classes) and travels as a broadcast array.  Returns
    (keys, n_rows, accuracy, log_loss) and the per-label table in the shape
    of :func:`per_class_metrics`.
    """
    scope = list(label_scope)
    values = sorted({r["label"] for r in labels.select("label").distinct().limit(MAX_LABELS + 1).collect()})
    if len(values) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} labels; the true column is not a class label")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("label_index", "label"))), lambda s: s["label"])
    label_arrays = labels.groupBy(*scope).agg(ordered.alias("_labels"))
    rows = preds.join(F.broadcast(label_arrays), scope)
    t, p = F.col(true_col), F.col(pred_col)
    p_true = F.element_at(F.col(prob_col), F.array_position("_labels", t).cast("int"))
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(p == t).alias("n_correct"),
        F.avg(clipped_neg_log(p_true, eps)).alias("log_loss"),
        F.first("_labels").alias("_labels"),
    ]
    for i, v in enumerate(values):
        aggs += [
            F.count_if((t == v) & (p == v)).alias(f"tp{i}"),
            F.count_if((t != v) & (p == v)).alias(f"fp{i}"),
            F.count_if((t == v) & (p != v)).alias(f"fn{i}"),
        ]
    wide = rows.groupBy(*keys).agg(*aggs)
    summary = wide.select(*keys, "n_rows", (F.col("n_correct") / F.col("n_rows")).alias("accuracy"), "log_loss")
    entries = F.array(*[
        F.struct(F.lit(v).cast("int").alias("label"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"))
        for i, v in enumerate(values)
    ])
    long = wide.select(*keys, "_labels", F.explode(entries).alias("e")).where(F.array_contains("_labels", F.col("e.label")))
    tp, fp, fn = F.col("e.tp").cast("long"), F.col("e.fp").cast("long"), F.col("e.fn").cast("long")
    per_class = long.select(
        *keys,
        F.col("e.label").alias("label"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        (tp + fn).alias("support"),
        _ratio_or_zero(tp, tp + fp).alias("precision"),
        _ratio_or_zero(tp, tp + fn).alias("recall"),
        _ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )
    return summary, per_class
