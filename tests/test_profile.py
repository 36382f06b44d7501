import pytest
from pyspark.sql import functions as F

from reliachem.plans import profile as P
from tests.oracle import assert_matches, duck

CASES = [
    (P.column_gap_counts, P.COLUMN_GAP_COUNTS_SQL),
    (P.missing_feature_report, P.MISSING_FEATURE_REPORT_SQL),
    (P.duplicate_row_count, P.DUPLICATE_ROW_COUNT_SQL),
    (P.distinct_value_counts, P.DISTINCT_VALUE_COUNTS_SQL),
    (P.constant_columns, P.CONSTANT_COLUMNS_SQL),
    (P.incomplete_rows, P.INCOMPLETE_ROWS_SQL),
    (P.complete_substances, P.COMPLETE_SUBSTANCES_SQL),
    (P.label_frequencies, P.LABEL_FREQUENCIES_SQL),
    (P.nitrogen_flag, P.NITROGEN_FLAG_SQL),
    (P.lookup_body_values, P.LOOKUP_BODY_VALUES_SQL),
    (P.resolve_structures, P.RESOLVE_STRUCTURES_SQL),
    (P.dataset_contract_violations, P.DATASET_CONTRACT_VIOLATIONS_SQL),
    (P.bundle_agreement_violations, P.BUNDLE_AGREEMENT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_jobs_match_reference_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("job,sql", CASES[:11], ids=[c[0].__name__ for c in CASES[:11]])
def test_profile_jobs_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), duck(odd_dir), sql)


def test_approximate_distinct_within_five_percent(spark, sf_small):
    exact = {r["feature"]: r["n_distinct"] for r in P.distinct_value_counts(spark, sf_small).collect()}
    approx = {r["feature"]: r["approx_distinct"] for r in P.approximate_distinct_profile(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    for f, n in exact.items():
        if n == 0:
            assert approx[f] == 0
        else:
            assert abs(approx[f] - n) <= 0.05 * n, (f, n, approx[f])


def test_constant_columns_are_dropped_from_written_table(spark, sf_small, out_dir):
    consts = {r["feature"] for r in P.constant_columns(spark, sf_small, out_dir=out_dir).collect()}
    written = spark.read.parquet(f"{out_dir}/descriptor_table")
    assert consts and not consts & set(written.columns)
    assert "chi_all_missing" in written.columns  # an all-missing column is not constant


def test_contract_flags_missing_column_and_labels(spark):
    rows = spark.createDataFrame([(1, 1, 0.5), (2, 2, 0.1)], "substance_id long, bcf_class int, a double")
    bundles = spark.createDataFrame(
        [(7, ["a", "b"], [1, 3])], "bundle_id long, feature_names array<string>, class_labels array<int>"
    )
    got = {tuple(r) for r in P.contract_violations(rows, bundles).collect()}
    assert got == {(7, "missing_column", "b"), (7, "unexpected_label", "2"), (7, "absent_label", "3")}
