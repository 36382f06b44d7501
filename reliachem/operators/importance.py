"""Feature importance tables: ranks per fold model, running totals, averages.

Importances arrive as a long table (run, split, feature_idx, feature,
importance).  Windows are partitioned by run and split, so each window holds
one model's feature list, never a whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_per_model(imp: DataFrame) -> DataFrame:
    """Rank every model's features by importance, feature_idx on ties."""
    w = Window.partitionBy("run_id", "split_idx").orderBy(F.col("importance").desc(), "feature_idx")
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def top_features(imp: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most important features of each model (rank-limited window)."""
    return ranked_per_model(imp).where(F.col("rank") <= n).select(
        "run_id", "split_idx", "rank", "feature_idx", "feature", "importance"
    )


def cumulative(imp: DataFrame) -> DataFrame:
    """Running total of importance down each model's ranked features."""
    w = Window.partitionBy("run_id", "split_idx").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    r = ranked_per_model(imp)
    return r.select(
        "run_id", "split_idx", "rank", "feature", "importance", F.sum("importance").over(w).alias("cumulative")
    )


def name_conflicts(imp: DataFrame) -> DataFrame:
    """(run_id, feature_idx) positions where the run's models list different names."""
    return (
        imp.groupBy("run_id", "feature_idx")
        .agg(F.count_distinct("feature").alias("n_names"), F.collect_set("feature").alias("names"))
        .where(F.col("n_names") > 1)
    )


def check_same_features(imp: DataFrame) -> None:
    """Fail when a run's models disagree on the feature at some position."""
    bad = name_conflicts(imp).limit(5).collect()
    if bad:
        detail = "; ".join(f"run {r['run_id']} position {r['feature_idx']}: {sorted(r['names'])}" for r in bad)
        raise ValueError(f"fold models list different features: {detail}")


def mean_importance(imp: DataFrame) -> DataFrame:
    """Mean and population deviation of each feature over a run's models.

    The divisor is the run's number of models, so a model that lists a
    feature at zero (or not at all) pulls its mean down.
    """
    models = imp.groupBy("run_id").agg(F.count_distinct("split_idx").alias("n_models"))
    sums = imp.groupBy("run_id", "feature_idx").agg(
        F.first("feature").alias("feature"),
        F.sum("importance").alias("s"),
        F.sum(F.col("importance") * F.col("importance")).alias("ss"),
        F.count(F.lit(1)).alias("n_listed"),
        F.stddev_pop("importance").alias("sd_listed"),
    )
    j = sums.join(models, "run_id")
    mean = F.col("s") / F.col("n_models")
    var = F.greatest(F.col("ss") / F.col("n_models") - mean * mean, F.lit(0.0))
    std = F.when(F.col("n_listed") == F.col("n_models"), F.col("sd_listed")).otherwise(F.sqrt(var))
    return j.select(
        "run_id", "feature_idx", "feature", F.col("n_models").cast("long").alias("n_models"),
        mean.alias("mean_importance"), std.alias("std_importance"),
    )


def top_by_mean(means: DataFrame, n: int = 10) -> DataFrame:
    """Each run's top ``n`` features by mean importance, feature_idx on ties."""
    w = Window.partitionBy("run_id").orderBy(F.col("mean_importance").desc(), "feature_idx")
    return (
        means.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("run_id", "rank", "feature_idx", "feature", "mean_importance")
    )
