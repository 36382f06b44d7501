"""How far the winners' probabilities can be trusted, and how molecules break into pieces.

``confidence_calibration`` bins each run's out-of-fold test predictions by
their largest class probability and compares, per bin, the mean confidence
with the share predicted correctly; a large gap says the confidence grades
(High, Moderate, Low) mean less than they claim.  ``molecule_pieces`` counts
the separate pieces of every molecule (salts, mixtures, oligomer fragments),
which the structure checks and descriptors rely on.  ``duplicate_leakage_metrics``
scores test rows apart whose structure was also among the training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliachem.operators import graph as G
from reliachem.operators import metrics as M
from reliachem.plans import trials as TR
from reliachem.plans.structures import duplicate_groups
from reliachem.session import new_work_dir
from reliachem.sources.result_store import write_table
from reliachem.sources.tables import read_table

N_BINS = 10


def confidence_bins(stacked: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """(run_id, bin, bin_low, bin_high, n_rows, mean_confidence, accuracy, gap) per confidence bin.

    Bin b holds max probabilities in [b / n, (b + 1) / n); a probability of
    exactly 1 falls in the last bin.
    """
    b = F.least(F.floor(F.col("max_prediction_probability") * n_bins), F.lit(n_bins - 1)).cast("int")
    agg = stacked.groupBy("run_id", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("max_prediction_probability").alias("mean_confidence"),
        F.avg((F.col("predicted_class") == F.col("true_class")).cast("double")).alias("accuracy"),
    )
    return agg.select(
        "run_id", "bin", (F.col("bin") / n_bins).alias("bin_low"), ((F.col("bin") + 1) / n_bins).alias("bin_high"),
        "n_rows", "mean_confidence", "accuracy", (F.col("accuracy") - F.col("mean_confidence")).alias("gap"),
    )


def confidence_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run and confidence tenth: rows, mean confidence, accuracy and their gap."""
    stacked = TR.stacked_test_predictions(read_table(spark, sf_dir, "trial_predictions"))
    return confidence_bins(stacked)


def molecule_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per molecule: number of separate pieces, atoms of the largest, and whether it is a salt or mixture."""
    atoms, bonds = read_table(spark, sf_dir, "atoms"), read_table(spark, sf_dir, "bonds")
    comps = G.connected_components(atoms.select("mol_id", "atom_id"), bonds)
    sizes = comps.groupBy("mol_id", "component").agg(F.count(F.lit(1)).alias("n"))
    return sizes.groupBy("mol_id").agg(
        F.count(F.lit(1)).alias("n_pieces"),
        F.max("n").alias("largest_piece_atoms"),
    ).select("mol_id", "n_pieces", "largest_piece_atoms", (F.col("n_pieces") > 1).alias("multi_piece"))


def leakage_metrics(preds: DataFrame, groups: DataFrame) -> DataFrame:
    """Winners' test metrics per run, by whether a training row has the same structure.

    ``groups`` gives each ``substance_id`` the ``group_id`` of its structure; one without
    a group matches none.  A split trains on all substances of its run that it doesn't
    hold out, so a group is in training if the run has more of its members than the
    split holds out.
    """
    labels = M.run_labels(preds)
    run, split = ["run_id", "group_id"], ["run_id", "split_idx", "group_id"]
    members = preds.select("run_id", "substance_id").distinct().join(groups, "substance_id")
    held = preds.where(F.col("role").isin("test", "validation")).select("run_id", "split_idx", "substance_id").distinct()
    n_members = members.groupBy(run).agg(F.count(F.lit(1)).alias("n_members"))
    n_held = held.join(groups, "substance_id").groupBy(split).agg(F.count(F.lit(1)).alias("n_held"))
    seen = n_held.join(n_members, run).where("n_members > n_held").select(*split, F.lit(True).alias("structure_in_training"))
    test = TR.winner_test_rows(preds, TR.winners_per_split(preds, labels))
    test = test.join(groups, "substance_id", "left").join(seen, split, "left").fillna(False, ["structure_in_training"])
    keys = ["run_id", "structure_in_training"]
    counts = test.groupBy(keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("substance_id").alias("n_substances"),
        F.avg((F.col("predicted_class") == F.col("true_class")).cast("double")).alias("accuracy"),
    )
    return counts.join(M.log_loss(test, keys, labels=labels), keys)


def duplicate_leakage_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each run's test scores rest on structures that were trained on under another id."""
    groups = duplicate_groups(read_table(spark, sf_dir, "atoms"), read_table(spark, sf_dir, "bonds"))
    groups = groups.select(F.col("mol_id").alias("substance_id"), "group_id")
    groups = write_table(groups, f"{new_work_dir(spark, 'leakage')}/groups")
    return leakage_metrics(read_table(spark, sf_dir, "trial_predictions"), groups)


CONFIDENCE_CALIBRATION_SQL = f"""
WITH {TR._WINNERS_CTE},
s AS (
  SELECT p.run_id, list_max(p.probabilities) AS conf, p.predicted_class = p.true_class AS ok
  FROM trial_predictions p JOIN best b
    ON p.run_id = b.run_id AND p.split_idx = b.split_idx AND p.candidate_idx = b.best_candidate_idx
  WHERE p.role = 'test'
),
binned AS (SELECT run_id, CAST(least(floor(conf * 10), 9) AS INTEGER) AS bin, conf, ok FROM s)
SELECT run_id, bin, bin / 10 AS bin_low, (bin + 1) / 10 AS bin_high, count(*) AS n_rows,
       avg(conf) AS mean_confidence, avg(CAST(ok AS DOUBLE)) AS accuracy,
       avg(CAST(ok AS DOUBLE)) - avg(conf) AS gap
FROM binned GROUP BY run_id, bin
"""

MOLECULE_PIECES_SQL = """
WITH RECURSIVE edges AS (
  SELECT mol_id, src AS a, dst AS b FROM bonds UNION ALL SELECT mol_id, dst, src FROM bonds
),
reach(mol_id, atom_id, other) AS (
  SELECT mol_id, atom_id, atom_id FROM atoms
  UNION
  SELECT r.mol_id, r.atom_id, e.b FROM reach r JOIN edges e ON e.mol_id = r.mol_id AND e.a = r.other
),
comp AS (SELECT mol_id, atom_id, min(other) AS c FROM reach GROUP BY mol_id, atom_id),
sizes AS (SELECT mol_id, c, count(*) AS n FROM comp GROUP BY mol_id, c)
SELECT mol_id, count(*) AS n_pieces, max(n) AS largest_piece_atoms, count(*) > 1 AS multi_piece
FROM sizes GROUP BY mol_id
"""
