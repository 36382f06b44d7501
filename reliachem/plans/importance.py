"""Jobs over the impurity importances of fold models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reliachem.operators import importance as I
from reliachem.sources.tables import read_table


def _importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "fold_importances")


def top_features_per_model(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """The ten most important features of each fold model."""
    return I.top_features(_importances(spark, sf_dir), n)


def cumulative_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running importance total over each model's features, most important first."""
    return I.cumulative(_importances(spark, sf_dir))


def mean_feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each feature's importance averaged over its run's models, zeros included."""
    imp = _importances(spark, sf_dir)
    I.check_same_features(imp)
    return I.mean_importance(imp)


def importance_ranking(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """Each run's top features by importance averaged over its fold models."""
    imp = _importances(spark, sf_dir)
    I.check_same_features(imp)
    return I.top_by_mean(I.mean_importance(imp), n)


# ------------------------------------------------------ DuckDB reference queries

TOP_FEATURES_PER_MODEL_SQL = """
SELECT run_id, split_idx, rank, feature_idx, feature, importance FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id, split_idx
                 ORDER BY importance DESC, feature_idx) AS INTEGER) AS rank
  FROM fold_importances) WHERE rank <= 10
"""

CUMULATIVE_IMPORTANCE_SQL = """
SELECT run_id, split_idx, rank, feature, importance,
       sum(importance) OVER (PARTITION BY run_id, split_idx ORDER BY rank
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY run_id, split_idx
                     ORDER BY importance DESC, feature_idx) AS INTEGER) AS rank FROM fold_importances)
"""

_MEAN_CTE = """
m AS (SELECT run_id, count(DISTINCT split_idx) AS n_models FROM fold_importances GROUP BY run_id),
means AS (
  SELECT f.run_id, f.feature_idx, min(f.feature) AS feature, m.n_models,
         sum(f.importance) / m.n_models AS mean_importance,
         sqrt(greatest(sum(f.importance * f.importance) / m.n_models
              - (sum(f.importance) / m.n_models) ^ 2, 0)) AS std_importance
  FROM fold_importances f JOIN m USING (run_id)
  GROUP BY f.run_id, f.feature_idx, m.n_models
)"""

MEAN_FEATURE_IMPORTANCE_SQL = f"WITH {_MEAN_CTE} SELECT * FROM means"

IMPORTANCE_RANKING_SQL = f"""
WITH {_MEAN_CTE}
SELECT run_id, rank, feature_idx, feature, mean_importance FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY mean_importance DESC, feature_idx) AS INTEGER) AS rank
  FROM means) WHERE rank <= 10
"""
