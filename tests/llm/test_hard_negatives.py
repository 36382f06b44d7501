"""Hard-negative mining against a plain search, on small rows with odd ones among them."""

import random

import pytest
from pyspark.sql import functions as F

from reliachem.llm import hard_negatives
from reliachem.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, anchor string"


def made_up_rows() -> list[tuple]:
    """Clusters that only a few coordinates tell apart, long and short vectors, ties, repeats and rows that take no part."""
    rng = random.Random(3)
    rows = []
    for k in range(400):
        center = [40.0 if i == k % 8 else 0.0 for i in range(8)]
        rows.append((k, rng.randrange(3), [(c + rng.uniform(-9, 9)) * (1 + k % 5) for c in center], "x"))
    rows += [rows[7], rows[20], (500, 1, rows[3][2], "x"), (501, 2, [0.0] * 8, None), (520, 1, [0.0] * 8, None)]
    rows += [(540, None, rows[3][2], ""), (None, 1, rows[3][2], ""), (560, 1, None, ""), (580, 1, [float("nan")] * 8, ""), (581, 1, [1.0, None] * 4, "")]
    return [*rows, (600, 1, [1.0, 2.0], ""), (601, 1, [1.0, 3.0], ""), (602, 0, [1.0, 1.5], ""), (620, 1, [], "")]


@pytest.mark.parametrize("block_rows", [32_768, 90])
def test_hard_negatives_match_plain_search(spark, monkeypatch, block_rows):
    for name, n in (("BLOCK_ROWS", block_rows), ("BLOCK_ANCHORS", block_rows // 10), ("BUCKET_ROWS", 30)):
        monkeypatch.setattr(hard_negatives, name, n)
    rows = [(r[0], r[1], [int(x // 1) for x in r[2]]) for r in made_up_rows() if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and x == x for x in r[2])]
    want = []
    for a, label, v in {(a, label, tuple(v)) for a, label, v in rows if a % 20 == 0}:
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, other) for b, other, w in rows if b != a and len(v) == len(w))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            found = [(b, -s) for s, b, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            want += [(a, positive, k, b, -p, s) for k, (b, s) in enumerate(found, 1)]
    table = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 20 == 0, scale=1.0)
    assert len(want) > 500 and sorted(map(tuple, found.collect())) == sorted(want)


def test_no_rows_have_no_negatives(spark):
    table = spark.createDataFrame(made_up_rows(), SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0


def test_coordinates_rule_out_far_rows():
    import numpy as np

    rng = np.random.default_rng(0)
    centers = rng.integers(-1000, 1000, (20, 16))
    vectors = np.repeat(centers, 50, axis=0) + rng.integers(-20, 20, (1000, 16))
    buckets = hard_negatives.build_buckets(np.arange(1000), np.zeros(1000, int), vectors)
    anchor = vectors[0]
    least = int(0.98 * (anchor @ anchor))
    seen = [b.ids[b.candidates(anchor, float(np.sqrt(anchor @ anchor)), least)] for b in buckets]
    assert set(np.flatnonzero(vectors @ anchor >= least)) <= set(np.concatenate(seen)) and sum(map(len, seen)) < 200
