import pytest
from pyspark.sql import functions as F

from reliachem.operators import importance as I
from reliachem.plans import importance as IP
from tests.oracle import assert_matches, duck

CASES = [
    (IP.top_features_per_model, IP.TOP_FEATURES_PER_MODEL_SQL),
    (IP.cumulative_importance, IP.CUMULATIVE_IMPORTANCE_SQL),
    (IP.mean_feature_importance, IP.MEAN_FEATURE_IMPORTANCE_SQL),
    (IP.importance_ranking, IP.IMPORTANCE_RANKING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_importance_jobs_match_reference_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), duck(sf_small), sql)


def test_last_cumulative_is_one(spark, sf_small):
    cum = IP.cumulative_importance(spark, sf_small)
    last = cum.groupBy("run_id", "split_idx").agg(F.max_by("cumulative", "rank").alias("c"))
    assert last.where(F.abs(F.col("c") - 1) > 1e-9).count() == 0


def test_conflicting_names_fail(spark):
    rows = [(1, 0, 0, "a", 0.5), (1, 0, 1, "b", 0.5), (1, 1, 0, "b", 0.5), (1, 1, 1, "a", 0.5)]
    imp = spark.createDataFrame(rows, "run_id long, split_idx int, feature_idx int, feature string, importance double")
    with pytest.raises(ValueError):
        I.check_same_features(imp)


def test_unlisted_feature_counts_as_zero(spark):
    rows = [(1, 0, 0, "a", 1.0), (1, 1, 0, "a", 0.0), (1, 1, 1, "b", 1.0)]
    imp = spark.createDataFrame(rows, "run_id long, split_idx int, feature_idx int, feature string, importance double")
    got = {r["feature"]: r["mean_importance"] for r in I.mean_importance(imp).collect()}
    assert got == {"a": 0.5, "b": 0.5}
