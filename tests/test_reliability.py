import pytest

from reliachem.plans import reliability as R
from tests.oracle import assert_matches, duck

CASES = [(R.confidence_calibration, R.CONFIDENCE_CALIBRATION_SQL), (R.molecule_pieces, R.MOLECULE_PIECES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf_small", "odd_dir"])
def test_reliability_jobs_match_reference_sql(spark, request, where, job, sql):
    d = request.getfixturevalue(where)
    assert_matches(job(spark, d), duck(d), sql)


def test_a_probability_of_one_falls_in_the_last_bin(spark):
    rows = spark.createDataFrame(
        [(1, 1.0, 1, 1), (1, 0.95, 2, 1), (1, 0.34, 3, 3)],
        "run_id long, max_prediction_probability double, predicted_class int, true_class int",
    )
    got = {r["bin"]: (r["n_rows"], r["accuracy"]) for r in R.confidence_bins(rows).collect()}
    assert got == {9: (2, 0.5), 3: (1, 1.0)}


def test_leakage_equals_a_look_at_every_split(spark, sf_tiny):
    from reliachem.plans import trials as TR
    from reliachem.plans.structures import structure_duplicate_groups
    from reliachem.sources.tables import read_table

    group = {r["mol_id"]: r["group_id"] for r in structure_duplicate_groups(spark, sf_tiny).collect()}
    preds = read_table(spark, sf_tiny, "trial_predictions").select("run_id", "split_idx", "substance_id").distinct().toPandas()
    want = {}
    for r in TR.stacked_test_predictions(read_table(spark, sf_tiny, "trial_predictions")).collect():
        run = preds[preds.run_id == r["run_id"]]
        held = set(run[run.split_idx == r["split_idx"]].substance_id)
        trained = {group[s] for s in set(run.substance_id) - held if s in group}
        want.setdefault((r["run_id"], group.get(r["substance_id"]) in trained), []).append(r)
    got = {(r["run_id"], r["structure_in_training"]): r for r in R.duplicate_leakage_metrics(spark, sf_tiny).collect()}
    assert got.keys() == want.keys()
    for key, rows in want.items():
        assert (got[key]["n_rows"], got[key]["n_substances"]) == (len(rows), len({r["substance_id"] for r in rows}))
        assert got[key]["accuracy"] == pytest.approx(sum(r["predicted_class"] == r["true_class"] for r in rows) / len(rows))


def test_pieces_count_bonds_whose_atom_has_no_row(spark, out_dir):
    """Made-up atoms 1 and 2 meet in an atom without a row, and atom 3 stands alone."""
    atoms = spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "mol_id long, atom_id int")
    atoms.write.parquet(f"{out_dir}/tables/atoms.parquet")
    spark.createDataFrame([(1, 1, 9, 1.0), (1, 2, 9, 1.0)], "mol_id long, src int, dst int, bond_order double").write.parquet(f"{out_dir}/tables/bonds.parquet")
    assert [tuple(r) for r in R.molecule_pieces(spark, f"{out_dir}/tables").collect()] == [(1, 2, 2, True)]
