"""Fitted preprocessing: imputation means, scaling statistics, class weights.

Statistics are fitted on training rows only and grouped by split, so one job
fits all splits: one wide aggregation (a handful of sums per feature) per
pass, with map-side partial aggregation, then an unpivot to a long table.
NaN and infinities count as gaps throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliachem.functions.columns import finite_or_null


def _long(wide: DataFrame, keys: Sequence[str], features: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Unpivot ``<stat>__<i>`` columns into rows (keys, feature_idx, feature, stats...)."""
    entries = [
        F.struct(
            F.lit(i).alias("feature_idx"),
            F.lit(f).alias("feature"),
            *[F.col(f"{s}__{i}").alias(s) for s in stats],
        )
        for i, f in enumerate(features)
    ]
    return wide.select(*keys, F.explode(F.array(*entries)).alias("e")).select(*keys, "e.*")


def clean_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace NaN and infinities by null in every feature column."""
    return rows.select(
        *[c for c in rows.columns if c not in features], *[finite_or_null(f).alias(f) for f in features]
    )


def imputation_means(train: DataFrame, features: Sequence[str], keys: Sequence[str] = ("split_idx",)) -> DataFrame:
    """Mean of each feature's finite training values per key; 0.0 when it has none."""
    aggs = [F.coalesce(F.avg(finite_or_null(f)), F.lit(0.0)).alias(f"mean__{i}") for i, f in enumerate(features)]
    wide = train.groupBy(*keys).agg(*aggs)
    return _long(wide, list(keys), features, ["mean"])


def means_as_array(means: DataFrame, keys: Sequence[str] = ("split_idx",), name: str = "means") -> DataFrame:
    """Per key, the means as one array in feature order (a tiny table)."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("feature_idx", "mean"))), lambda s: s["mean"])
    return means.groupBy(*keys).agg(ordered.alias(name))


def impute_array(features: Sequence[str], means_col: str = "means") -> F.Column:
    """The features as one array, each gap replaced by the matching mean."""
    return F.array(
        *[F.coalesce(finite_or_null(f), F.element_at(F.col(means_col), i + 1)) for i, f in enumerate(features)]
    )


def feature_stats(imputed: DataFrame, n_features: int, keys: Sequence[str] = ("split_idx",), array_col: str = "imputed") -> DataFrame:
    """Mean, population deviation, min and max of each imputed feature per key.

    ``scale`` is the deviation, or 1.0 where min equals max (a constant
    feature); the test is on min and max because rounding can leave a tiny
    non-zero deviation on a constant column.
    """
    long = imputed.select(*keys, F.posexplode(array_col).alias("feature_idx", "x"))
    stats = long.groupBy(*keys, "feature_idx").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max")
    )
    return stats.select(
        *keys,
        F.col("feature_idx").cast("int").alias("feature_idx"),
        "mean",
        "std",
        "min",
        "max",
        F.when(F.col("min") == F.col("max"), F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
    )


def imputed_feature_stats(train: DataFrame, features: Sequence[str], keys: Sequence[str] = ("split_idx",)) -> DataFrame:
    """What :func:`feature_stats` gives once gaps are filled with the mean, in one pass over the rows with gaps.

    Filling gaps with the mean changes neither mean, min nor max; it only spreads the
    squared deviations over all rows.  A feature without any value is filled with 0.0.
    """
    aggs = []
    for i, f in enumerate(features):
        x = finite_or_null(f)
        filled = F.stddev_pop(x) * F.sqrt(F.count(x) / F.count(F.lit(1)))
        aggs += [c.alias(f"{s}__{i}") for s, c in (("mean", F.avg(x)), ("std", filled), ("min", F.min(x)), ("max", F.max(x)))]
    stats = ["mean", "std", "min", "max"]
    long = _long(train.groupBy(*keys).agg(*aggs), keys, features, stats)
    long = long.select(*keys, "feature_idx", "feature", *[F.coalesce(s, F.lit(0.0)).alias(s) for s in stats])
    return long.withColumn("scale", F.when(F.col("min") == F.col("max"), F.lit(1.0)).otherwise(F.col("std")))


def stats_as_arrays(stats: DataFrame, keys: Sequence[str] = ("split_idx",)) -> DataFrame:
    """Per key: arrays of mean, scale, min and max in feature order."""
    s = F.array_sort(F.collect_list(F.struct("feature_idx", "mean", "scale", "min", "max")))
    return (
        stats.groupBy(*keys)
        .agg(s.alias("_s"))
        .select(
            *keys,
            F.transform("_s", lambda e: e["mean"]).alias("mu"),
            F.transform("_s", lambda e: e["scale"]).alias("sigma"),
            F.transform("_s", lambda e: e["min"]).alias("lo"),
            F.transform("_s", lambda e: e["max"]).alias("hi"),
        )
    )


def standardize_array(x: str = "imputed", mu: str = "mu", sigma: str = "sigma") -> F.Column:
    """(x - mean) / scale, element by element."""
    return F.zip_with(
        F.zip_with(F.col(x), F.col(mu), lambda a, m: a - m), F.col(sigma), lambda d, s: d / s
    )


def balanced_class_weights(train: DataFrame, keys: Sequence[str] = ("split_idx",), label_col: str = "label") -> DataFrame:
    """Row weight n / (K n_c) per key and class present in the training rows."""
    counts = train.groupBy(*keys, label_col).agg(F.count(F.lit(1)).alias("n_rows"))
    from pyspark.sql import Window

    w = Window.partitionBy(*keys)
    n = F.sum("n_rows").over(w)
    k = F.count(F.lit(1)).over(w)
    return counts.select(*keys, F.col(label_col).cast("int").alias("label"), "n_rows", (n / (k * F.col("n_rows"))).alias("weight"))
