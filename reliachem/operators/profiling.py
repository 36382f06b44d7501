"""Column profiling: gap counts, distinct counts, constant columns, duplicates.

Every profile is one or two aggregation passes over the table, whatever its
width.  Per-column results come back as one wide row of counters that is
turned long (one row per column) with ``explode``; only that row, a few
numbers per column, ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliachem.functions.columns import finite_or_null, is_finite, nan_to_null


def _long(wide: DataFrame, features: Sequence[str], fields: dict[str, str], shared: Sequence[str] = ()) -> DataFrame:
    """Turn one wide row of ``<field>__<i>`` counters into one row per feature.

    ``shared`` columns of the wide row are repeated on every output row.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("feature"),
                F.lit(i).cast("int").alias("feature_idx"),
                *[F.col(f"{field}__{i}").alias(field) for field in fields],
                *[F.col(c) for c in shared],
            )
            for i, name in enumerate(features)
        ]
    )
    out = wide.select(F.explode(entries).alias("e")).select("e.*")
    return out.select("feature", "feature_idx", *[F.col(f).cast(t).alias(f) for f, t in fields.items()], *shared)


def missing_counts(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, feature_idx, n_missing, n_rows); null, NaN and infinities are missing."""
    aggs = [F.count_if(~is_finite(f)).alias(f"n_missing__{i}") for i, f in enumerate(features)]
    wide = rows.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    return _long(wide, features, {"n_missing": "long"}, shared=["n_rows"])


def finite_means(rows: DataFrame, features: Sequence[str]) -> list[float]:
    """Mean of each column's finite values, 0.0 for a column without any."""
    row = rows.agg(*[F.coalesce(F.avg(finite_or_null(f)), F.lit(0.0)).alias(f"m{i}") for i, f in enumerate(features)]).first()
    return [float(row[f"m{i}"]) for i in range(len(features))]


def mean_imputed(rows: DataFrame, features: Sequence[str], means: Sequence[float]) -> DataFrame:
    """Replace missing (null, NaN, infinite) values by the given means."""
    return rows.select(
        *[c for c in rows.columns if c not in features],
        *[F.coalesce(finite_or_null(f), F.lit(m)).alias(f) for f, m in zip(features, means)],
    )


def _distinct_key(c: str) -> Column:
    # Adding 0.0 folds -0.0 into 0.0, so both signs count as one value.
    return nan_to_null(F.col(c)) + F.lit(0.0)


def distinct_counts(rows: DataFrame, features: Sequence[str], salt_buckets: int = 64) -> DataFrame:
    """(feature, n_distinct) of non-null, non-NaN values; infinities count.

    Values are unpivoted to (feature, value) and de-duplicated with a map-side
    combine; the final count per feature is spread over ``salt_buckets``
    partial counts, so a column with billions of distinct values is not
    counted by one task.
    """
    distinct = _unpivot_values(rows, features).distinct()
    partial = distinct.groupBy("i", F.pmod(F.xxhash64("v"), F.lit(salt_buckets)).alias("b")).agg(F.count(F.lit(1)).alias("n"))
    counts = partial.groupBy("i").agg(F.sum("n").alias("n_distinct"))
    names = rows.sparkSession.createDataFrame(list(enumerate(features)), "i int, feature string")
    return (
        F.broadcast(names)
        .join(counts, "i", "left")
        .select("feature", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))
    )


def _unpivot_values(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """(i, v): every non-missing value with its column index; -0.0 folded into 0.0."""
    entries = F.array(*[F.struct(F.lit(i).alias("i"), _distinct_key(f).alias("v")) for i, f in enumerate(features)])
    long = rows.select(F.explode(entries).alias("e")).select(F.col("e.i").alias("i"), F.col("e.v").alias("v"))
    return long.where(F.col("v").isNotNull())


def approximate_distinct_counts(rows: DataFrame, features: Sequence[str], lg_config_k: int = 14) -> DataFrame:
    """(feature, approx_distinct) from one HyperLogLog sketch per column.

    Sketches (2^lg_config_k registers, about 0.8% relative error at 14) are
    built map-side and merged per column, so only sketches are shuffled.
    """
    long = _unpivot_values(rows, features)
    # The sketch takes integers: feed it each value's 64-bit hash.
    sketch = F.hll_sketch_agg(F.xxhash64("v"), lg_config_k)
    est = long.groupBy("i").agg(F.hll_sketch_estimate(sketch).alias("approx_distinct"))
    names = rows.sparkSession.createDataFrame(list(enumerate(features)), "i int, feature string")
    return (
        F.broadcast(names)
        .join(est, "i", "left")
        .select("feature", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"))
    )


def constant_columns(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, value) for columns whose non-missing values are all equal.

    NaN is missing and infinities are values; a column with no value is not
    constant.  Equality is judged by min = max, which is one partial
    aggregate per column rather than a distinct count.
    """
    aggs = []
    for i, f in enumerate(features):
        v = nan_to_null(F.col(f))
        aggs += [F.min(v).alias(f"lo__{i}"), F.max(v).alias(f"hi__{i}")]
    wide = rows.agg(*aggs)
    long = _long(wide, features, {"lo": "double", "hi": "double"})
    return long.where(F.col("lo").isNotNull() & (F.col("lo") == F.col("hi"))).select("feature", F.col("lo").alias("value"))


def gap_features(rows: DataFrame, features: Sequence[str]) -> list[str]:
    """Names of the columns with at least one null or NaN, in table order."""
    row = rows.agg(*[F.count_if(nan_to_null(F.col(f)).isNull()).alias(f"g{i}") for i, f in enumerate(features)]).first()
    return [f for i, f in enumerate(features) if row[f"g{i}"] > 0]


def duplicate_summary(rows: DataFrame, id_col: str) -> DataFrame:
    """n_rows, n_duplicates (rows equal to an earlier one in all but the id), n_distinct.

    Grouping treats null as equal to null and NaN as equal to NaN.  The
    partial aggregate collapses a hot group inside each map task, so a value
    repeated in a third of all rows costs no more than any other group.
    """
    others = [c for c in rows.columns if c != id_col]
    groups = rows.groupBy(*others).agg(F.count(F.lit(1)).alias("m"))
    return groups.agg(
        F.sum("m").cast("long").alias("n_rows"),
        F.sum(F.col("m") - 1).cast("long").alias("n_duplicates"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_duplicates", F.lit(0)).alias("n_duplicates"),
        (F.coalesce("n_rows", F.lit(0)) - F.coalesce("n_duplicates", F.lit(0))).alias("n_distinct"),
    )


def any_missing(cols: Sequence[str], dtypes: dict[str, str]) -> Column:
    """True when any of ``cols`` is null, or NaN for floating columns."""
    conds = []
    for c in cols:
        cond = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            cond = cond | F.isnan(c)
        conds.append(cond)
    out = F.lit(False)
    for cond in conds:
        out = out | cond
    return out
