"""Close relatives of other classes, against all pairs of molecules compared in plain Python."""

from collections import defaultdict

import pytest

from reliachem.plans import structures as ST


def test_relatives_match_all_pairs(spark, sf_tiny):
    table = lambda name: spark.read.parquet(f"{sf_tiny}/{name}.parquet")
    labels = {(a.mol_id, a.atom_id): (a.element, a.charge, a.implicit_h, a.aromatic) for a in table("atoms").collect()}
    around = defaultdict(list)
    for b in table("bonds").collect():
        if (b.mol_id, b.src) in labels and (b.mol_id, b.dst) in labels:
            around[b.mol_id, b.src].append((b.bond_order, (b.mol_id, b.dst)))
            around[b.mol_id, b.dst].append((b.bond_order, (b.mol_id, b.src)))
    sets = defaultdict(set)
    for step in range(3):
        for (mol, _), label in labels.items():
            sets[mol].add((step, label))
        labels = {at: (label, tuple(sorted((order, repr(labels[to])) for order, to in around[at]))) for at, label in labels.items()}
    classes = {r.substance_id: r.bcf_class for r in table("substances").collect() if r.bcf_class in (1, 2, 3) and r.substance_id in sets}
    want = {}
    for a, own in classes.items():
        near = [(-len(sets[a] & sets[b]) / len(sets[a] | sets[b]), b) for b in classes if b != a]
        near = [(s, b) for s, b in near if s <= -0.5]
        others = [x for x in near if classes[x[1]] != own]
        if others:
            unlike, b = min(others)
            want[a] = (own, len(near), len(others), b, classes[b], pytest.approx(-unlike))
    found = {r.mol_id: tuple(r[1:]) for r in ST.activity_cliffs(spark, sf_tiny).collect()}
    assert want and found == want
