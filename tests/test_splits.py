import pytest
from pyspark.sql import functions as F

from reliachem.plans import splits as SP
from tests.oracle import assert_matches, duck

CASES = [
    (SP.stratified_fold_assignment, SP.STRATIFIED_FOLD_ASSIGNMENT_SQL),
    (SP.validation_holdout, SP.VALIDATION_HOLDOUT_SQL),
    (SP.split_class_counts, SP.SPLIT_CLASS_COUNTS_SQL),
    (SP.balanced_class_weights, SP.BALANCED_CLASS_WEIGHTS_SQL),
    (SP.training_imputation_means, SP.TRAINING_IMPUTATION_MEANS_SQL),
    (SP.training_feature_stats, SP.TRAINING_FEATURE_STATS_SQL),
    (SP.contiguous_folds, SP.CONTIGUOUS_FOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_split_jobs_match_reference_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), duck(sf_small), sql)


def test_fold_sizes_differ_by_at_most_one(spark, sf_small):
    folds = SP.stratified_fold_assignment(spark, sf_small)
    per = folds.groupBy("repeat", "label", "fold").count().groupBy("repeat", "label").agg(
        (F.max("count") - F.min("count")).alias("spread")
    )
    assert per.agg(F.max("spread")).first()[0] <= 1
    overall = folds.groupBy("repeat", "fold").count().groupBy("repeat").agg((F.max("count") - F.min("count")).alias("s"))
    assert overall.agg(F.max("s")).first()[0] <= 1


def test_roles_disjoint_and_each_row_tested_once_per_repeat(spark, sf_small):
    roles = SP.validation_holdout(spark, sf_small)
    assert roles.groupBy("split_idx", "substance_id").count().where("count > 1").count() == 0
    tests = roles.where("role = 'test'").withColumn("repeat", F.floor(F.col("split_idx") / 5))
    assert tests.groupBy("repeat", "substance_id").count().where("count <> 1").count() == 0


def test_standardized_training_rows_have_zero_mean(spark, sf_small):
    df = SP.imputed_standardized_features(spark, sf_small, 3)
    train = df.where("role = 'train'").select(F.posexplode("scaled").alias("i", "v"))
    worst = train.groupBy("i").agg(F.abs(F.avg("v")).alias("m")).agg(F.max("m")).first()[0]
    assert worst < 1e-9


def test_too_few_rows_is_an_error():
    with pytest.raises(ValueError):
        SP.check_split_count(4)
