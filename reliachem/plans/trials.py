"""Jobs over scored tuning runs: metrics, winners, summaries and stacked predictions.

Input is the ``trial_predictions`` table: one row per scored row of a tuning
run, keyed by run, candidate, split and role, with the true class, the
predicted class and the class probabilities in ascending label order.

Every job scores all runs, candidates and splits in one pass.  Winners are
picked from validation losses first and only the winners' test rows are scored
further (a semi-join against a table of runs x splits), so test metrics never
scan the losing candidates' rows twice.

Each job has a DuckDB reference query beside it (``*_SQL``) that states the
same result over the same tables; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliachem.functions.columns import first_argmax_position, mean_pm_std_text, probability_column_exprs
from reliachem.operators import metrics as M
from reliachem.operators import selection as S
from reliachem.session import new_work_dir
from reliachem.sources.result_store import read_runs, write_csv, write_runs, write_table
from reliachem.sources.tables import CLASS_LABELS, read_table

KEYS = M.GROUP_KEYS
SPLIT_KEYS = ["run_id", "model", "split_idx", "repeat", "fold"]
SCALAR_METRICS = [
    "validation_loss",
    "test_log_loss",
    "accuracy",
    "avg_precision",
    "avg_recall",
    "macro_f1",
    "weighted_f1",
]
CLASS_METRICS = ["precision", "recall", "f1"]


def _predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "trial_predictions")


# ---------------------------------------------------------------- group metrics

def split_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of correct predictions per run, candidate, split and role."""
    acc = M.accuracy(_predictions(spark, sf_dir), KEYS)
    return acc.select(*KEYS, "n_rows", "n_correct", "accuracy")


def candidate_log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean clipped negative log probability of the true class per group."""
    return M.log_loss(_predictions(spark, sf_dir), KEYS)


def per_class_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precision, recall and F1 for every label of the run in every group."""
    return M.per_class_metrics(_predictions(spark, sf_dir), KEYS)


def macro_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plain means over labels of per-class precision, recall and F1."""
    return M.macro_metrics(M.per_class_metrics(_predictions(spark, sf_dir), KEYS), KEYS)


def weighted_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """F1 averaged over labels, weighted by true counts."""
    return M.weighted_f1(M.per_class_metrics(_predictions(spark, sf_dir), KEYS), KEYS)


# --------------------------------------------------------------------- winners

def validation_losses(preds: DataFrame, labels: DataFrame) -> DataFrame:
    """Validation log loss per run, split and candidate, with repeat and fold."""
    val = preds.where(F.col("role") == "validation")
    return M.log_loss(val, [*SPLIT_KEYS, "candidate_idx"], labels=labels)


def winners_per_split(preds: DataFrame, labels: DataFrame) -> DataFrame:
    """Best candidate of every run and split (null winner when none is finite)."""
    return S.best_candidate(validation_losses(preds, labels), SPLIT_KEYS)


def best_candidate_per_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run and split, the candidate with the lowest validation loss."""
    preds = _predictions(spark, sf_dir)
    best = winners_per_split(preds, M.run_labels(preds))
    return best.select("run_id", "split_idx", "best_candidate_idx", "best_validation_loss", "n_candidates")


def best_split_per_repeat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run and repeat, the fold whose winner has the lowest validation loss."""
    preds = _predictions(spark, sf_dir)
    return S.best_split_per_repeat(winners_per_split(preds, M.run_labels(preds)))


def best_split_overall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run, the single best split; its winning model is the one kept."""
    preds = _predictions(spark, sf_dir)
    return S.best_split_overall(winners_per_split(preds, M.run_labels(preds)))


def winner_test_rows(preds: DataFrame, best: DataFrame) -> DataFrame:
    """Test rows of each split's winning candidate (semi-join on runs x splits)."""
    winners = best.where(F.col("best_candidate_idx").isNotNull()).select(
        "run_id", "split_idx", F.col("best_candidate_idx").alias("candidate_idx")
    )
    test = preds.where(F.col("role") == "test")
    return test.join(winners, ["run_id", "split_idx", "candidate_idx"], "left_semi")


def fold_records(preds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One record per run and split, plus the winners' per-class test metrics."""
    labels = M.run_labels(preds)
    best = winners_per_split(preds, labels)
    test = winner_test_rows(preds, best)
    tk = ["run_id", "split_idx"]
    summary, per_class = M.one_pass_metrics(test, labels, tk)
    scores = summary.select(*tk, F.col("log_loss").alias("test_log_loss"), "accuracy", F.col("n_rows").alias("n_test"))
    macro = M.macro_metrics(per_class, tk)
    wf1 = M.weighted_f1(per_class, tk)
    records = (
        best.join(scores, tk, "left")
        .join(macro, tk, "left")
        .join(wf1, tk, "left")
        .select(
            "run_id",
            "model",
            "split_idx",
            "repeat",
            "fold",
            "best_candidate_idx",
            F.col("best_validation_loss").alias("validation_loss"),
            "test_log_loss",
            "accuracy",
            "avg_precision",
            "avg_recall",
            "macro_f1",
            "weighted_f1",
            "n_test",
        )
    )
    return records, per_class


def fold_metric_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Winner, validation loss and test metrics for every run and split."""
    return fold_records(_predictions(spark, sf_dir))[0]


# ------------------------------------------------------------------- summaries

def fold_metrics_long(records: DataFrame, per_class: DataFrame) -> DataFrame:
    """Fold metrics as (run_id, repeat, split_idx, metric, label, value) rows."""
    scalar = records.select(
        "run_id",
        "repeat",
        "split_idx",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                    for m in SCALAR_METRICS
                ]
            )
        ).alias("m"),
    ).select("run_id", "repeat", "split_idx", "m.metric", F.lit(None).cast("int").alias("label"), "m.value")
    split_repeat = records.select("run_id", "split_idx", "repeat")
    per_label = per_class.join(split_repeat, ["run_id", "split_idx"]).select(
        "run_id",
        "repeat",
        "split_idx",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in CLASS_METRICS])
        ).alias("m"),
        "label",
    ).select("run_id", "repeat", "split_idx", "m.metric", "label", "m.value")
    return scalar.unionByName(per_label)


def summarize(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean and population deviation of each metric; every fold counts once."""
    return long.groupBy(*keys, "metric", "label").agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
    )


def repeat_metric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean and deviation of every fold metric within each repeat of a run."""
    records, per_class = fold_records(_predictions(spark, sf_dir))
    return summarize(fold_metrics_long(records, per_class), ["run_id", "repeat"])


def overall_metric_summary(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean and deviation of every fold metric over all splits of a run.

    Fold records and the summary are saved under ``out_dir`` (a fresh work
    folder by default) so they can be reloaded without recomputation.
    """
    records, per_class = fold_records(_predictions(spark, sf_dir))
    out = out_dir or new_work_dir(spark, "overall_metric_summary")
    records = write_table(records, f"{out}/fold_records")
    per_class = write_table(per_class, f"{out}/fold_class_metrics")
    summary = summarize(fold_metrics_long(records, per_class), ["run_id"])
    return write_table(summary, f"{out}/overall_summary")


def metric_report_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Final metrics per run as 'mean +/- std' text, four decimals."""
    records, per_class = fold_records(_predictions(spark, sf_dir))
    summary = summarize(fold_metrics_long(records, per_class), ["run_id"])
    return summary.select("run_id", "metric", "label", mean_pm_std_text("mean", "std").alias("text"))


# ----------------------------------------------------------------- predictions

def stacked_test_predictions(preds: DataFrame, labels: Sequence[int] = CLASS_LABELS) -> DataFrame:
    """The winners' test rows of all splits, with probabilities spread out."""
    best = winners_per_split(preds, M.run_labels(preds))
    test = winner_test_rows(preds, best)
    return test.select(
        "run_id",
        "model",
        "repeat",
        "fold",
        "split_idx",
        "substance_id",
        "true_class",
        "predicted_class",
        F.array_max("probabilities").alias("max_prediction_probability"),
        *probability_column_exprs("probabilities", list(labels)),
    )


def out_of_fold_predictions(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stack each run's winning test predictions, tagged with repeat and fold.

    The stack is saved as a typed table and exported as CSV with a header.
    """
    stacked = stacked_test_predictions(_predictions(spark, sf_dir)).drop("model")
    out = out_dir or new_work_dir(spark, "out_of_fold_predictions")
    saved = write_table(stacked, f"{out}/table")
    write_csv(saved, f"{out}/csv")
    return saved


def probability_columns(spark: SparkSession, sf_dir: str, labels: Sequence[int] = CLASS_LABELS) -> DataFrame:
    """Each prediction's probabilities as columns, with its largest value and label."""
    preds = _predictions(spark, sf_dir)
    lab = F.array(*[F.lit(x) for x in labels])
    return preds.select(
        "prediction_id",
        *probability_column_exprs("probabilities", list(labels)),
        F.array_max("probabilities").alias("max_prediction_probability"),
        F.element_at(lab, first_argmax_position("probabilities")).alias("argmax_class"),
        "predicted_class",
    )


def soft_vote_predictions(
    members: DataFrame,
    weights: dict[str, float],
    labels: Sequence[int] = CLASS_LABELS,
    member_col: str = "model",
    keys: Sequence[str] = ("split_idx", "substance_id"),
) -> DataFrame:
    """Weighted mean of member probabilities, then the first most probable label.

    Rows are kept only where every member scored them.  The weights table has
    one row per member and joins as a broadcast.
    """
    spark = members.sparkSession
    w = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], f"{member_col} string, weight double")
    k = len(labels)
    joined = members.join(F.broadcast(w), member_col)
    sums = [F.sum(F.col("weight") * F.element_at("probabilities", i + 1)).alias(f"s{i}") for i in range(k)]
    agg = joined.groupBy(*keys, "true_class").agg(
        F.count(F.lit(1)).alias("n_members"), F.sum("weight").alias("w"), *sums
    ).where(F.col("n_members") == len(weights))
    probs = F.array(*[F.col(f"s{i}") / F.col("w") for i in range(k)])
    lab = F.array(*[F.lit(x) for x in labels])
    out = agg.select(*keys, "true_class", probs.alias("p"))
    return out.select(
        *keys,
        "true_class",
        F.element_at(lab, first_argmax_position("p")).alias("predicted_class"),
        *probability_column_exprs("p", list(labels)),
        F.array_max("p").alias("max_prediction_probability"),
    )


def soft_vote(spark: SparkSession, sf_dir: str, weights: Sequence[float] | None = None) -> DataFrame:
    """Combine the models' winning test probabilities per split and row."""
    preds = _predictions(spark, sf_dir)
    best = winners_per_split(preds, M.run_labels(preds))
    test = winner_test_rows(preds, best)
    models = sorted(r[0] for r in preds.select("model").distinct().collect())
    if weights is None:
        weights = [1.0] * len(models)
    if len(weights) != len(models):
        raise ValueError(f"{len(weights)} weights given for {len(models)} models {models}")
    return soft_vote_predictions(test, dict(zip(models, weights)))


def patience_cutoff(spark: SparkSession, sf_dir: str, patience: int | None = 2) -> DataFrame:
    """Where a patience-limited search over splits and candidates stops, and its winner."""
    preds = _predictions(spark, sf_dir)
    losses = validation_losses(preds, M.run_labels(preds)).withColumnRenamed("log_loss", "validation_loss")
    return S.patience_walk(losses, patience)


def result_store_roundtrip(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save stacked predictions partitioned by run and model, then reload them."""
    stacked = stacked_test_predictions(_predictions(spark, sf_dir))
    path = f"{out_dir or new_work_dir(spark, 'result_store')}/out_of_fold_predictions"
    write_runs(stacked, path, "run_id", ["model"])
    cols = [
        "run_id", "model", "repeat", "fold", "split_idx", "substance_id", "true_class",
        "predicted_class", "max_prediction_probability", "prob_class_1", "prob_class_2", "prob_class_3",
    ]
    return read_runs(spark, path, "run_id", like=stacked, columns=cols)


def store_results(test: DataFrame, labels: DataFrame, path: str) -> None:
    """Store runs' test rows and their metrics per split, in place of what the store has of these runs."""
    metrics, _ = M.one_pass_metrics(test, labels, ["run_id", "split_idx"])
    write_runs(test.drop("role"), f"{path}/results", "run_id")
    write_runs(metrics, f"{path}/split_metrics", "run_id")


def tuning_run_replacement(spark: SparkSession, sf_dir: str, model: str = "forest", out_dir: str | None = None) -> DataFrame:
    """Replace the stored first-candidate results of one model's runs by their winners' results.

    Other runs stay as they are.  A run for which no candidate won keeps what is stored.
    """
    preds, path = _predictions(spark, sf_dir), out_dir or new_work_dir(spark, "run_replacement")
    labels = M.run_labels(preds)
    provisional = preds.where((F.col("role") == "test") & (F.col("candidate_idx") == 0))
    store_results(provisional, labels, path)
    rerun = preds.where(F.col("model") == model)
    store_results(winner_test_rows(rerun, winners_per_split(rerun, labels)).select(preds.columns), labels, path)
    return read_runs(spark, f"{path}/results", "run_id", like=provisional.drop("role"))


# ------------------------------------------------------ DuckDB reference queries

_LABELS_CTE = """
labels AS (
  SELECT run_id, true_class AS label,
         row_number() OVER (PARTITION BY run_id ORDER BY true_class) AS label_pos
  FROM (SELECT DISTINCT run_id, true_class FROM trial_predictions)
)"""

_LOSS_EXPR = (
    "avg(-ln(greatest(least(p.probabilities[l.label_pos], 1 - 2.220446049250313e-16), "
    "2.220446049250313e-16)))"
)

CANDIDATE_LOG_LOSS_SQL = f"""
WITH {_LABELS_CTE}
SELECT p.run_id, p.candidate_idx, p.split_idx, p.role, {_LOSS_EXPR} AS log_loss
FROM trial_predictions p JOIN labels l ON p.run_id = l.run_id AND p.true_class = l.label
GROUP BY p.run_id, p.candidate_idx, p.split_idx, p.role
"""

SPLIT_ACCURACY_SQL = """
SELECT run_id, candidate_idx, split_idx, role, count(*) AS n_rows,
       count(*) FILTER (WHERE predicted_class = true_class) AS n_correct,
       count(*) FILTER (WHERE predicted_class = true_class) / count(*) AS accuracy
FROM trial_predictions GROUP BY run_id, candidate_idx, split_idx, role
"""

_PER_CLASS_BODY = """
counts AS (
  SELECT p.run_id, p.candidate_idx, p.split_idx, p.role, l.label,
         count(*) FILTER (WHERE p.true_class = l.label AND p.predicted_class = l.label) AS tp,
         count(*) FILTER (WHERE p.true_class <> l.label AND p.predicted_class = l.label) AS fp,
         count(*) FILTER (WHERE p.true_class = l.label AND p.predicted_class <> l.label) AS fn
  FROM trial_predictions p JOIN labels l ON p.run_id = l.run_id
  GROUP BY p.run_id, p.candidate_idx, p.split_idx, p.role, l.label
),
per_class AS (
  SELECT run_id, candidate_idx, split_idx, role, label, tp, fp, fn, tp + fn AS support,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM counts
)"""

PER_CLASS_METRICS_SQL = f"WITH {_LABELS_CTE}, {_PER_CLASS_BODY} SELECT * FROM per_class"

MACRO_METRICS_SQL = f"""
WITH {_LABELS_CTE}, {_PER_CLASS_BODY}
SELECT run_id, candidate_idx, split_idx, role, avg(precision) AS avg_precision,
       avg(recall) AS avg_recall, avg(f1) AS macro_f1
FROM per_class GROUP BY run_id, candidate_idx, split_idx, role
"""

WEIGHTED_F1_SQL = f"""
WITH {_LABELS_CTE}, {_PER_CLASS_BODY}
SELECT run_id, candidate_idx, split_idx, role, sum(f1 * support) / sum(support) AS weighted_f1
FROM per_class GROUP BY run_id, candidate_idx, split_idx, role
"""

_WINNERS_CTE = f"""
{_LABELS_CTE},
vloss AS (
  SELECT p.run_id, p.model, p.split_idx, p.repeat, p.fold, p.candidate_idx, {_LOSS_EXPR} AS log_loss
  FROM trial_predictions p JOIN labels l ON p.run_id = l.run_id AND p.true_class = l.label
  WHERE p.role = 'validation'
  GROUP BY p.run_id, p.model, p.split_idx, p.repeat, p.fold, p.candidate_idx
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, split_idx
              ORDER BY CASE WHEN isfinite(log_loss) THEN 0 ELSE 1 END, log_loss, candidate_idx) AS rn,
            count(*) OVER (PARTITION BY run_id, split_idx) AS n_candidates
  FROM vloss
),
best AS (
  SELECT run_id, model, split_idx, repeat, fold,
         CASE WHEN isfinite(log_loss) THEN candidate_idx END AS best_candidate_idx,
         CASE WHEN isfinite(log_loss) THEN log_loss ELSE 'inf'::DOUBLE END AS best_validation_loss,
         n_candidates
  FROM ranked WHERE rn = 1
)"""

BEST_CANDIDATE_PER_SPLIT_SQL = f"""
WITH {_WINNERS_CTE}
SELECT run_id, split_idx, best_candidate_idx, best_validation_loss, n_candidates FROM best
"""

BEST_SPLIT_PER_REPEAT_SQL = f"""
WITH {_WINNERS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, repeat ORDER BY best_validation_loss, fold) AS k FROM best)
SELECT run_id, repeat, fold AS best_fold, split_idx AS best_split_idx, best_candidate_idx, best_validation_loss
FROM r WHERE k = 1
"""

BEST_SPLIT_OVERALL_SQL = f"""
WITH {_WINNERS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY best_validation_loss, split_idx) AS k FROM best)
SELECT run_id, model, split_idx AS best_split_idx, repeat, fold, best_candidate_idx, best_validation_loss
FROM r WHERE k = 1
"""

_FOLD_RECORDS_CTE = f"""
{_WINNERS_CTE},
wt AS (
  SELECT p.* FROM trial_predictions p JOIN best b
    ON p.run_id = b.run_id AND p.split_idx = b.split_idx AND p.candidate_idx = b.best_candidate_idx
  WHERE p.role = 'test'
),
wt_loss AS (
  SELECT p.run_id, p.split_idx, {_LOSS_EXPR} AS test_log_loss, count(*) AS n_test,
         count(*) FILTER (WHERE p.predicted_class = p.true_class) / count(*) AS accuracy
  FROM wt p JOIN labels l ON p.run_id = l.run_id AND p.true_class = l.label
  GROUP BY p.run_id, p.split_idx
),
wt_counts AS (
  SELECT p.run_id, p.split_idx, l.label,
         count(*) FILTER (WHERE p.true_class = l.label AND p.predicted_class = l.label) AS tp,
         count(*) FILTER (WHERE p.true_class <> l.label AND p.predicted_class = l.label) AS fp,
         count(*) FILTER (WHERE p.true_class = l.label AND p.predicted_class <> l.label) AS fn
  FROM wt p JOIN labels l ON p.run_id = l.run_id
  GROUP BY p.run_id, p.split_idx, l.label
),
wt_class AS (
  SELECT run_id, split_idx, label, tp + fn AS support,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM wt_counts
),
wt_macro AS (
  SELECT run_id, split_idx, avg(precision) AS avg_precision, avg(recall) AS avg_recall,
         avg(f1) AS macro_f1, sum(f1 * support) / sum(support) AS weighted_f1
  FROM wt_class GROUP BY run_id, split_idx
),
records AS (
  SELECT b.run_id, b.model, b.split_idx, b.repeat, b.fold, b.best_candidate_idx,
         b.best_validation_loss AS validation_loss, w.test_log_loss, w.accuracy,
         m.avg_precision, m.avg_recall, m.macro_f1, m.weighted_f1, w.n_test
  FROM best b
  LEFT JOIN wt_loss w ON b.run_id = w.run_id AND b.split_idx = w.split_idx
  LEFT JOIN wt_macro m ON b.run_id = m.run_id AND b.split_idx = m.split_idx
),
long AS (
  SELECT run_id, repeat, split_idx, metric, CAST(NULL AS INTEGER) AS label, CAST(value AS DOUBLE) AS value
  FROM records UNPIVOT (value FOR metric IN
       (validation_loss, test_log_loss, accuracy, avg_precision, avg_recall, macro_f1, weighted_f1))
  UNION ALL
  SELECT run_id, repeat, split_idx, metric, label, value
  FROM (SELECT c.run_id, r.repeat, c.split_idx, c.label, c.precision, c.recall, c.f1
        FROM wt_class c JOIN records r ON c.run_id = r.run_id AND c.split_idx = r.split_idx)
       UNPIVOT (value FOR metric IN (precision, recall, f1))
)"""

FOLD_METRIC_RECORDS_SQL = f"WITH {_FOLD_RECORDS_CTE} SELECT * FROM records"

REPEAT_METRIC_SUMMARY_SQL = f"""
WITH {_FOLD_RECORDS_CTE}
SELECT run_id, repeat, metric, label, count(*) AS n_folds, avg(value) AS mean, stddev_pop(value) AS std
FROM long GROUP BY run_id, repeat, metric, label
"""

OVERALL_METRIC_SUMMARY_SQL = f"""
WITH {_FOLD_RECORDS_CTE}
SELECT run_id, metric, label, count(*) AS n_folds, avg(value) AS mean, stddev_pop(value) AS std
FROM long GROUP BY run_id, metric, label
"""

_STACKED_SELECT = """
SELECT p.run_id, p.repeat, p.fold, p.split_idx, p.substance_id, p.true_class, p.predicted_class,
       list_max(p.probabilities) AS max_prediction_probability,
       p.probabilities[1] AS prob_class_1, p.probabilities[2] AS prob_class_2,
       p.probabilities[3] AS prob_class_3
FROM trial_predictions p JOIN best b
  ON p.run_id = b.run_id AND p.split_idx = b.split_idx AND p.candidate_idx = b.best_candidate_idx
WHERE p.role = 'test'
"""

OUT_OF_FOLD_PREDICTIONS_SQL = f"WITH {_WINNERS_CTE} {_STACKED_SELECT}"

RESULT_STORE_ROUNDTRIP_SQL = f"""
WITH {_WINNERS_CTE}, s AS ({_STACKED_SELECT.replace('SELECT p.run_id,', 'SELECT p.run_id, p.model,')})
SELECT * FROM s
"""

PROBABILITY_COLUMNS_SQL = """
SELECT prediction_id, probabilities[1] AS prob_class_1, probabilities[2] AS prob_class_2,
       probabilities[3] AS prob_class_3, list_max(probabilities) AS max_prediction_probability,
       CAST(list_position(probabilities, list_max(probabilities)) AS INTEGER) AS argmax_class,
       predicted_class
FROM trial_predictions
"""

SOFT_VOTE_SQL = f"""
WITH {_WINNERS_CTE},
wt AS (
  SELECT p.* FROM trial_predictions p JOIN best b
    ON p.run_id = b.run_id AND p.split_idx = b.split_idx AND p.candidate_idx = b.best_candidate_idx
  WHERE p.role = 'test'
),
n_models AS (SELECT count(DISTINCT model) AS n FROM trial_predictions),
v AS (
  SELECT split_idx, substance_id, true_class, count(*) AS n_members,
         avg(probabilities[1]) AS p1, avg(probabilities[2]) AS p2, avg(probabilities[3]) AS p3
  FROM wt GROUP BY split_idx, substance_id, true_class
)
SELECT split_idx, substance_id, true_class,
       CASE WHEN p1 >= p2 AND p1 >= p3 THEN 1 WHEN p2 >= p3 THEN 2 ELSE 3 END AS predicted_class,
       p1 AS prob_class_1, p2 AS prob_class_2, p3 AS prob_class_3,
       greatest(p1, p2, p3) AS max_prediction_probability
FROM v, n_models WHERE n_members = n_models.n
"""

METRIC_REPORT_TEXT_SQL = f"""
WITH {_FOLD_RECORDS_CTE},
s AS (SELECT run_id, metric, label, avg(value) AS mean, stddev_pop(value) AS std
      FROM long GROUP BY run_id, metric, label)
SELECT run_id, metric, label, printf('%.4f +/- %.4f', round(mean, 4), round(std, 4)) AS text FROM s
"""

PATIENCE_CUTOFF_SQL = f"""
WITH {_WINNERS_CTE},
steps AS (
  SELECT run_id, split_idx, candidate_idx, log_loss,
         row_number() OVER (PARTITION BY run_id ORDER BY split_idx, candidate_idx) - 1 AS step
  FROM vloss
),
prev AS (
  SELECT *, min(CASE WHEN isfinite(log_loss) THEN log_loss END) OVER (PARTITION BY run_id ORDER BY step
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
  FROM steps
),
imp AS (
  SELECT *, isfinite(log_loss) AND (prev_best IS NULL OR log_loss < prev_best) AS improved FROM prev
),
cnt AS (
  SELECT *, max(CASE WHEN improved THEN step END) OVER (PARTITION BY run_id ORDER BY step
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp
  FROM imp
),
c2 AS (SELECT *, CASE WHEN last_imp IS NULL THEN step + 1 ELSE step - last_imp END AS counter FROM cnt),
stop AS (
  SELECT run_id, coalesce(min(step) FILTER (WHERE counter >= 2), max(step)) AS stop_step FROM c2 GROUP BY run_id
),
walked AS (SELECT c2.* FROM c2 JOIN stop USING (run_id) WHERE step <= stop_step),
best_step AS (
  SELECT run_id, arg_min(split_idx, log_loss) AS best_split_idx, arg_min(candidate_idx, log_loss) AS best_candidate_idx,
         min(log_loss) AS best_validation_loss
  FROM walked WHERE improved GROUP BY run_id
),
stop_step AS (
  SELECT run_id, count(*) AS n_steps_taken, arg_max(split_idx, step) AS stop_split_idx,
         arg_max(candidate_idx, step) AS stop_candidate_idx
  FROM walked GROUP BY run_id
)
SELECT s.run_id, s.n_steps_taken, s.stop_split_idx, s.stop_candidate_idx, b.best_split_idx,
       b.best_candidate_idx, coalesce(b.best_validation_loss, 'inf'::DOUBLE) AS best_validation_loss
FROM stop_step s LEFT JOIN best_step b USING (run_id)
"""

TUNING_RUN_REPLACEMENT_SQL = f"""
WITH {_WINNERS_CTE}
SELECT p.* EXCLUDE (role) FROM trial_predictions p JOIN best b USING (run_id, split_idx)
WHERE p.role = 'test' AND p.candidate_idx = CASE WHEN p.model = 'forest' THEN b.best_candidate_idx ELSE 0 END
"""
