"""Split and preprocessing jobs over the descriptor table.

Stratified 5 x 5 fold assignment, validation hold-outs, per-split class
counts, training imputation means, scaling statistics, the imputed and
standardized matrix of one split, balanced class weights, and contiguous
folds of the registry table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliachem.operators import preprocess as P
from reliachem.operators import splits as SP
from reliachem.sources.tables import LABEL_COLUMN, descriptor_features, read_table

N_FOLDS = 5
N_REPEATS = 5
SEED = 42


def descriptor_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "descriptor_rows")


def check_split_count(n_rows: int, n_folds: int = N_FOLDS, n_repeats: int = N_REPEATS) -> int:
    """Number of splits the assignment yields; fails unless it is n_folds x n_repeats.

    Ranks of all classes, shifted by their offsets, cover 0..n-1 exactly once,
    so every fold is filled as soon as there are at least ``n_folds`` rows.
    """
    n_splits = n_repeats * min(n_folds, n_rows)
    if n_splits != n_folds * n_repeats:
        raise ValueError(f"{n_rows} rows give {n_splits} splits, expected {n_folds * n_repeats}")
    return n_splits


def fold_table(rows: DataFrame, check: bool = True) -> DataFrame:
    labelled = rows.select("substance_id", F.col(LABEL_COLUMN).alias("label"))
    if check:
        check_split_count(labelled.count())
    return SP.stratified_folds(labelled, seed=SEED, n_folds=N_FOLDS, n_repeats=N_REPEATS)


def holdout_table(rows: DataFrame) -> DataFrame:
    return SP.validation_holdout(fold_table(rows), seed=SEED, n_folds=N_FOLDS)


def stratified_fold_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every descriptor row's test fold in each of five repeats, balanced by class."""
    return fold_table(descriptor_rows(spark, sf_dir))


def validation_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, validation and test roles of every row in all 25 splits."""
    return holdout_table(descriptor_rows(spark, sf_dir))


def split_class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per split and role, per class and in total (label null)."""
    roles = holdout_table(descriptor_rows(spark, sf_dir))
    per_class = roles.groupBy("split_idx", "role", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = per_class.groupBy("split_idx", "role").agg(F.sum("n_rows").alias("n_rows"))
    return per_class.unionByName(totals.withColumn("label", F.lit(None).cast("int")))


def training_rows(rows: DataFrame, roles: DataFrame, features: list[str]) -> DataFrame:
    """(split_idx, substance_id, features...) for every split's training rows."""
    train = roles.where(F.col("role") == "train").select("split_idx", "substance_id")
    return train.join(rows.select("substance_id", *features), "substance_id")


def split_imputation_means(rows: DataFrame, roles: DataFrame, features: list[str]) -> DataFrame:
    return P.imputation_means(training_rows(rows, roles, features), features)


def split_feature_stats(rows: DataFrame, roles: DataFrame, features: list[str]) -> tuple[DataFrame, DataFrame]:
    """Imputation means and imputed-training statistics of every split."""
    stats = P.imputed_feature_stats(training_rows(rows, roles, features), features)
    return stats.select("split_idx", "feature_idx", "feature", "mean"), stats


def training_imputation_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per split, each feature's mean over its training rows (0.0 if none)."""
    rows = descriptor_rows(spark, sf_dir)
    features = descriptor_features(rows)
    return split_imputation_means(rows, holdout_table(rows), features)


def training_feature_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per split, mean, population deviation, min, max and scale of each imputed feature."""
    rows = descriptor_rows(spark, sf_dir)
    features = descriptor_features(rows)
    _, stats = split_feature_stats(rows, holdout_table(rows), features)
    return stats.select("split_idx", "feature", "mean", "std", "min", "max", "scale")


def prepared_split(rows: DataFrame, split_idx: int, features: list[str]) -> DataFrame:
    """One split's rows with roles, imputed and standardized feature arrays."""
    roles = holdout_table(rows).where(F.col("split_idx") == split_idx)
    return prepare_roles(rows, roles, features)


def prepare_roles(rows: DataFrame, roles: DataFrame, features: list[str]) -> DataFrame:
    """Rows of the splits in ``roles`` with imputed and standardized feature arrays.

    Means and scales come from each split's training rows only, so no
    statistic ever sees a validation or test value.
    """
    means, stats = split_feature_stats(rows, roles, features)
    arrays = P.means_as_array(means).join(P.stats_as_arrays(stats), "split_idx")
    joined = roles.join(rows.select("substance_id", *features), "substance_id").join(F.broadcast(arrays), "split_idx")
    imputed = joined.select(
        "split_idx", "substance_id", "role", "label", "mu", "sigma", "lo", "hi", P.impute_array(features).alias("imputed")
    )
    return imputed.select(
        "split_idx", "substance_id", "role", "label", "imputed", P.standardize_array().alias("scaled"), "mu", "sigma", "lo", "hi"
    )


def imputed_standardized_features(spark: SparkSession, sf_dir: str, split_idx: int = 0) -> DataFrame:
    """One split's rows, gaps filled with training means and standardized."""
    rows = descriptor_rows(spark, sf_dir)
    prepared = prepared_split(rows, split_idx, descriptor_features(rows))
    return prepared.select("substance_id", "role", "label", "imputed", "scaled")


def balanced_class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per split, the class weights that balance the training classes."""
    roles = holdout_table(descriptor_rows(spark, sf_dir))
    return P.balanced_class_weights(roles.where(F.col("role") == "train"))


def contiguous_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registry rows in id order, cut into five consecutive folds."""
    return SP.contiguous_folds(read_table(spark, sf_dir, "substances"), n_folds=N_FOLDS)


# ------------------------------------------------------ DuckDB reference queries

_FOLDS_CTE = """
reps AS (
  SELECT d.substance_id, d.bcf_class AS label, r.range AS repeat
  FROM descriptor_rows d, range(5) r
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY repeat, label
              ORDER BY md5('outer:42:' || repeat || ':' || substance_id), substance_id) - 1 AS rk
  FROM reps
),
offsets AS (
  SELECT label, coalesce(sum(n) OVER (ORDER BY label ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT bcf_class AS label, count(*) AS n FROM descriptor_rows GROUP BY bcf_class)
),
folds AS (
  SELECT CAST(repeat AS INTEGER) AS repeat, substance_id, label,
         CAST((off + rk) % 5 AS INTEGER) AS fold, CAST(repeat * 5 + (off + rk) % 5 AS INTEGER) AS split_idx
  FROM ranked JOIN offsets USING (label)
)"""

STRATIFIED_FOLD_ASSIGNMENT_SQL = f"WITH {_FOLDS_CTE} SELECT * FROM folds"

_HOLDOUT_CTE = f"""
{_FOLDS_CTE},
per_split AS (
  SELECT CAST(f.repeat * 5 + s.range AS INTEGER) AS split_idx, f.substance_id, f.label, f.fold = s.range AS is_test
  FROM folds f, range(5) s
),
rest AS (SELECT * FROM per_split WHERE NOT is_test),
cn AS (SELECT split_idx, label, count(*) AS n_c FROM rest GROUP BY split_idx, label),
q1 AS (
  SELECT *, sum(n_c) OVER (PARTITION BY split_idx) AS n FROM cn
),
q2 AS (
  SELECT *, CAST(ceil(n * 0.125) AS BIGINT) AS m FROM q1
),
q3 AS (
  SELECT *, (m * n_c) // n AS base, (m * n_c) % n AS rem FROM q2
),
q4 AS (
  SELECT *, m - sum(base) OVER (PARTITION BY split_idx) AS left_over,
         row_number() OVER (PARTITION BY split_idx ORDER BY rem DESC, label) AS rpos
  FROM q3
),
quotas AS (SELECT split_idx, label, base + CASE WHEN rpos <= left_over THEN 1 ELSE 0 END AS quota FROM q4),
inner_ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY split_idx, label
              ORDER BY md5('inner:' || (42 + split_idx) || ':' || substance_id), substance_id) - 1 AS rk
  FROM rest r
),
holdout AS (
  SELECT i.split_idx, i.substance_id, i.label,
         CASE WHEN i.rk < q.quota THEN 'validation' ELSE 'train' END AS role
  FROM inner_ranked i JOIN quotas q USING (split_idx, label)
  UNION ALL
  SELECT split_idx, substance_id, label, 'test' AS role FROM per_split WHERE is_test
)"""

VALIDATION_HOLDOUT_SQL = f"WITH {_HOLDOUT_CTE} SELECT * FROM holdout"

SPLIT_CLASS_COUNTS_SQL = f"""
WITH {_HOLDOUT_CTE}
SELECT split_idx, role, label, count(*) AS n_rows FROM holdout
GROUP BY GROUPING SETS ((split_idx, role, label), (split_idx, role))
"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH {_HOLDOUT_CTE},
c AS (SELECT split_idx, label, count(*) AS n_rows FROM holdout WHERE role = 'train' GROUP BY split_idx, label)
SELECT split_idx, label, n_rows,
       sum(n_rows) OVER (PARTITION BY split_idx) / (count(*) OVER (PARTITION BY split_idx) * n_rows) AS weight
FROM c
"""

_LONG_FEATURES_CTE = """
feature_names AS (
  SELECT column_name AS feature, CAST(ordinal_position - 6 AS INTEGER) AS feature_idx
  FROM information_schema.columns
  WHERE table_name = 'descriptor_rows' AND ordinal_position > 5
),
long_values AS (
  SELECT substance_id, feature, CASE WHEN isfinite(v) THEN v END AS v
  FROM (UNPIVOT descriptor_rows ON COLUMNS(* EXCLUDE (substance_id, cas, qsar_ready_smiles, mol, bcf_class))
        INTO NAME feature VALUE v)
)"""

TRAINING_IMPUTATION_MEANS_SQL = f"""
WITH {_HOLDOUT_CTE}, {_LONG_FEATURES_CTE},
tr AS (SELECT split_idx, substance_id FROM holdout WHERE role = 'train'),
sums AS (
  SELECT t.split_idx, l.feature, avg(l.v) AS mean
  FROM tr t JOIN long_values l USING (substance_id)
  GROUP BY t.split_idx, l.feature
)
SELECT sp.split_idx, f.feature_idx, f.feature, coalesce(s.mean, 0.0) AS mean
FROM (SELECT DISTINCT split_idx FROM tr) sp CROSS JOIN feature_names f
LEFT JOIN sums s ON s.split_idx = sp.split_idx AND s.feature = f.feature
"""

TRAINING_FEATURE_STATS_SQL = f"""
WITH {_HOLDOUT_CTE}, {_LONG_FEATURES_CTE},
tr AS (SELECT split_idx, substance_id FROM holdout WHERE role = 'train'),
grid AS (
  SELECT t.split_idx, t.substance_id, f.feature FROM tr t CROSS JOIN feature_names f
),
vals AS (
  SELECT g.split_idx, g.feature, l.v
  FROM grid g LEFT JOIN long_values l ON l.substance_id = g.substance_id AND l.feature = g.feature
),
means AS (SELECT split_idx, feature, coalesce(avg(v), 0.0) AS m FROM vals GROUP BY split_idx, feature),
imp AS (
  SELECT v.split_idx, v.feature, coalesce(v.v, m.m) AS x
  FROM vals v JOIN means m USING (split_idx, feature)
)
SELECT split_idx, feature, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS min, max(x) AS max,
       CASE WHEN min(x) = max(x) THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM imp GROUP BY split_idx, feature
"""

CONTIGUOUS_FOLDS_SQL = """
WITH o AS (SELECT substance_id, row_number() OVER (ORDER BY substance_id) - 1 AS position,
                  count(*) OVER () AS n FROM substances),
p AS (SELECT *, n // 5 AS size, n % 5 AS extra FROM o)
SELECT substance_id, position,
       CAST(CASE WHEN position < extra * (size + 1) THEN position // (size + 1)
                 ELSE extra + (position - extra * (size + 1)) // size END AS INTEGER) AS fold
FROM p
"""
