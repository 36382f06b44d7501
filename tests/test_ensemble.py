import pytest

from reliachem.plans import ensemble as EN


def test_member_parameters_come_from_bundles(spark, sf_small):
    members = EN.member_parameters(spark.read.parquet(f"{sf_small}/bundles.parquet"))
    assert members["forest"] == {"n_estimators": 650, "max_depth": None}
    assert members["boosting"]["n_estimators"] == 300 and members["boosting"]["max_depth"] == 4
    assert members["logistic"] == {"C": 1.0, "l1_ratio": 0.5}
    assert members["svc"] == {"gamma": 0.0125, "C": 41.5}


def test_disagreeing_bundles_are_refused_before_any_fit(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/descriptor_rows.parquet")
    bundles = spark.read.parquet(f"{sf_small}/bundles.parquet")
    EN.check_bundles(rows, bundles, [1001, 1002, 1003, 1004])
    with pytest.raises(ValueError, match="fail their checks"):
        EN.check_bundles(rows, bundles, [1001, 1005])


def test_voting_stacks_each_test_row_once_per_repeat(spark, sf_tiny, tmp_path):
    small = {
        "svc": {"gamma": 0.0125, "C": 41.5},
        "forest": {"n_estimators": 10, "max_depth": 4},
        "logistic": {"C": 1.0, "l1_ratio": 0.5},
        "boosting": {"n_estimators": 3, "max_depth": 2, "learning_rate": 0.05},
    }
    out = EN.voting_ensemble_cross_validation(spark, sf_tiny, out_dir=str(tmp_path / "v"), splits=[0, 1], members=small).collect()
    assert out
    ids = [(r["repeat"], r["substance_id"]) for r in out]
    assert len(ids) == len(set(ids))
    for r in out:
        ps = [r["prob_class_1"], r["prob_class_2"], r["prob_class_3"]]
        assert sum(ps) == pytest.approx(1.0)
        assert r["max_prediction_probability"] == pytest.approx(max(ps))
        assert r["predicted_class"] == 1 + ps.index(max(ps))
