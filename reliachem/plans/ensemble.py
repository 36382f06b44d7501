"""Soft-voting ensemble of four saved model settings, cross-validated.

The members' tuned parameters come from saved bundles (a kernel SVC, a
forest, a logistic regression and a boosted model).  Before any fit, the
bundles must agree with each other on feature names and labels, and the
descriptor table must carry every required column and exactly their labels.
Each split then refits every member on its training rows (the logistic
member on standardized features, the others on imputed raw features), and
the ensemble's probability is the equal-weight mean of the members'.  The
split results go through the same trial store, metrics and summaries as any
cross-validation, and the test rows of all splits are stacked out of fold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliachem.functions.columns import first_argmax_position
from reliachem.plans import crossval as CV
from reliachem.plans import domain as DM
from reliachem.plans import fits as FT
from reliachem.plans import profile as PF
from reliachem.plans import splits as SPL
from reliachem.session import new_work_dir
from reliachem.sources import bundles as B
from reliachem.sources.result_store import write_table
from reliachem.sources.tables import descriptor_features, read_table

# Saved bundles whose settings make up the ensemble, and the member each holds.
MEMBER_BUNDLES = {1001: "svc", 1002: "forest", 1003: "logistic", 1004: "boosting"}


def _number(value: str | None):
    if value is None or value == "None":
        return None
    f = float(value)
    return int(f) if f.is_integer() and "." not in value and "e" not in value.lower() else f


def member_parameters(bundles: DataFrame, ids: dict[int, str] = MEMBER_BUNDLES) -> dict[str, dict]:
    """Each member's fit parameters from its bundle's best hyperparameters."""
    rows = {r["bundle_id"]: r for r in bundles.where(F.col("bundle_id").isin(list(ids))).collect()}
    missing = [b for b in ids if b not in rows]
    if missing:
        raise ValueError(f"bundles {missing} are missing")
    out = {}
    for bid, kind in ids.items():
        hp = dict(rows[bid]["best_hyperparameters"])
        if kind == "svc":
            out[kind] = {"gamma": float(hp["gamma"]), "C": float(hp["C"])}
        elif kind == "forest":
            out[kind] = {"n_estimators": int(hp["n_estimators"]), "max_depth": _number(hp.get("max_depth"))}
        elif kind == "logistic":
            out[kind] = {"C": float(hp["C"]), "l1_ratio": float(hp.get("l1l2_ratio", hp.get("l1_ratio", 0.5)))}
        elif kind == "boosting":
            out[kind] = {"n_estimators": int(hp["n_estimators"]), "max_depth": _number(hp.get("max_depth", "3")), "learning_rate": 0.05}
    return out


def check_bundles(rows: DataFrame, bundles: DataFrame, ids: Sequence[int]) -> None:
    """Fail on any disagreement among the member bundles or with the table."""
    members = bundles.where(F.col("bundle_id").isin(list(ids)))
    agreement = PF.agreement_violations(members).limit(5).collect()
    contract = PF.contract_violations(rows, members).limit(5).collect()
    if agreement or contract:
        raise ValueError(f"member bundles fail their checks: {[tuple(r) for r in agreement + contract]}")


class VotingCrossValidation(CV.CrossValidation):
    """Cross-validation whose single candidate is the refitted soft-voting ensemble."""

    def __init__(self, spark: SparkSession, rows: DataFrame, features: list[str], members: dict[str, dict], store_dir: str):
        preset = CV.Preset("voting", [members], scaled=False, run_id=1)
        super().__init__(spark, rows, features, [preset], store_dir)
        self.members = members

    def run_split(self, split_idx: int, presets: list[CV.Preset]) -> None:
        prepared = self.splits.prepare(split_idx)
        repeat, fold = divmod(split_idx, SPL.N_FOLDS)
        parts, folder = [], self._trial_dir("voting", split_idx)
        _, stats = SPL.split_feature_stats(self.rows, self.splits.roles(split_idx), self.features)
        stats = stats.orderBy("feature_idx").collect()
        means, scales = [r["mean"] for r in stats], [r["scale"] for r in stats]
        for kind, params in self.members.items():
            frame = FT.model_frame(prepared, self.labels, kind in FT.SCALED_MODELS)
            model = FT.fit_model(kind, frame.where(F.col("role") == "train"), len(self.labels), len(self.features),
                                 FT.SEED + split_idx, **params)
            B.save_bundle(self.spark, self.member_path(folder, kind), model, self.features, self.labels, means, means, scales, split_idx,
                          scaled=kind in FT.SCALED_MODELS)
            held = frame.where(F.col("role").isin("validation", "test"))
            parts.append(FT.scored_rows(model, held, self.labels).select("substance_id", "role", "true_class", "probabilities"))
        stacked = parts[0]
        for p in parts[1:]:
            stacked = stacked.unionByName(p)
        k = len(self.labels)
        mean = stacked.groupBy("substance_id", "role", "true_class").agg(
            *[F.avg(F.element_at("probabilities", i + 1)).alias(f"p{i}") for i in range(k)]
        )
        probs = F.array(*[F.col(f"p{i}") for i in range(k)])
        lab = F.array(*[F.lit(v) for v in self.labels])
        voted = mean.select(
            F.lit(1).cast("long").alias("run_id"), F.lit(repeat).alias("repeat"), F.lit(fold).alias("fold"),
            F.lit(0).alias("candidate_idx"), "role", "substance_id", "true_class",
            F.element_at(lab, first_argmax_position(probs)).alias("predicted_class"), probs.alias("probabilities"),
        )
        voted.write.mode("errorifexists").parquet(folder)

    @staticmethod
    def member_path(trial_folder: str, kind: str) -> str:
        """Where the attempt that wrote ``trial_folder`` keeps a member's bundle."""
        return f"{trial_folder.replace('/trials/model=', '/members/model=')}/{kind}"


def voting_ensemble_cross_validation(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, splits: Sequence[int] = range(CV.N_SPLITS), parallel: int = 6,
    members: dict[str, dict] | None = None,
) -> DataFrame:
    """Refit four saved settings per split, vote softly, and stack the out-of-fold test rows.

    ``members`` replaces the bundles' settings (same keys), for quick runs.
    """
    out_dir = out_dir or new_work_dir(spark, "voting")
    rows = read_table(spark, sf_dir, "descriptor_rows")
    bundles = read_table(spark, sf_dir, "bundles")
    check_bundles(rows, bundles, list(MEMBER_BUNDLES))
    members = members or member_parameters(bundles)
    features = descriptor_features(rows)
    cv = VotingCrossValidation(spark, rows, features, members, f"{out_dir}/cv")
    cv.run(splits, parallel)
    cv.results()
    split, _ = cv.best_split("voting")
    dom = DM.fit_domain(spark, rows, cv.splits.roles(split).select("substance_id", "role"), run_id=1, split_idx=split,
                        work=f"{out_dir}/domain")
    dist = DM.training_mean_distances(dom)
    t = DM.threshold(dom, dist)
    write_table(DM.summary_row(dom, dist, t), f"{out_dir}/domain_summary")
    write_table(DM.feature_range_report(dom), f"{out_dir}/feature_ranges")
    write_table(DM.training_distance_report(dom, dist, t), f"{out_dir}/training_distances")
    winner = CV.completed_attempts(spark, f"{cv.store_dir}/trials")["voting", split]
    B.save_ensemble(spark, f"{out_dir}/ensemble_bundle", {kind: cv.member_path(winner, kind) for kind in members})
    test = cv.trials().where(F.col("role") == "test")
    labels = cv.labels
    stacked = test.select(
        "repeat", "substance_id", "fold", "split_idx", "true_class", "predicted_class",
        F.array_max("probabilities").alias("max_prediction_probability"),
        *[F.element_at("probabilities", i + 1).alias(f"prob_class_{v}") for i, v in enumerate(labels)],
    )
    return write_table(stacked, f"{out_dir}/out_of_fold_predictions")
