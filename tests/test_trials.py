import pytest

from reliachem.plans import trials as T
from tests.oracle import assert_matches, duck

CASES = [
    (T.split_accuracy, T.SPLIT_ACCURACY_SQL),
    (T.candidate_log_loss, T.CANDIDATE_LOG_LOSS_SQL),
    (T.per_class_metrics, T.PER_CLASS_METRICS_SQL),
    (T.macro_metrics, T.MACRO_METRICS_SQL),
    (T.weighted_f1, T.WEIGHTED_F1_SQL),
    (T.best_candidate_per_split, T.BEST_CANDIDATE_PER_SPLIT_SQL),
    (T.best_split_per_repeat, T.BEST_SPLIT_PER_REPEAT_SQL),
    (T.best_split_overall, T.BEST_SPLIT_OVERALL_SQL),
    (T.fold_metric_records, T.FOLD_METRIC_RECORDS_SQL),
    (T.repeat_metric_summary, T.REPEAT_METRIC_SUMMARY_SQL),
    (T.overall_metric_summary, T.OVERALL_METRIC_SUMMARY_SQL),
    (T.metric_report_text, T.METRIC_REPORT_TEXT_SQL),
    (T.out_of_fold_predictions, T.OUT_OF_FOLD_PREDICTIONS_SQL),
    (T.result_store_roundtrip, T.RESULT_STORE_ROUNDTRIP_SQL),
    (T.probability_columns, T.PROBABILITY_COLUMNS_SQL),
    (T.soft_vote, T.SOFT_VOTE_SQL),
    (T.patience_cutoff, T.PATIENCE_CUTOFF_SQL),
    (T.tuning_run_replacement, T.TUNING_RUN_REPLACEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_trial_jobs_match_reference_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), duck(sf_small), sql)
