import itertools
from collections import Counter, defaultdict

import pytest
from reliachem.plans import structures as S
from tests.oracle import assert_matches, duck

CASES = [
    (S.hydrogen_expansion, S.HYDROGEN_EXPANSION_SQL),
    (S.graph_descriptors, S.GRAPH_DESCRIPTORS_SQL),
    (S.atom_environments, S.ATOM_ENVIRONMENTS_SQL),
    (S.invalid_structure_policy, S.INVALID_STRUCTURE_POLICY_SQL),
    (S.structure_text_consistency, S.STRUCTURE_TEXT_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_structure_jobs_match_reference_sql(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), duck(sf_small), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_structure_jobs_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), duck(odd_dir), sql)


def test_expanded_bonds_add_one_per_hydrogen(spark, sf_tiny, out_dir):
    atoms = S.hydrogen_expansion(spark, sf_tiny, out_dir=out_dir)
    bonds = spark.read.parquet(f"{out_dir}/bonds")
    n_orig = spark.read.parquet(f"{sf_tiny}/bonds.parquet").count()
    n_added = atoms.where("is_added").count()
    assert bonds.count() == n_orig + n_added
    assert bonds.where("src >= dst").count() == 0


def _brute_groups(atoms, bonds, rounds=3):
    """Exact refinement with sorted tuples, for comparison with the hashed version."""
    label = {(r["mol_id"], r["atom_id"]): (r["element"], r["charge"], r["implicit_h"], r["aromatic"]) for r in atoms}
    nbrs = defaultdict(list)
    for b in bonds:
        nbrs[(b["mol_id"], b["src"])].append((b["bond_order"], (b["mol_id"], b["dst"])))
        nbrs[(b["mol_id"], b["dst"])].append((b["bond_order"], (b["mol_id"], b["src"])))
    sigs = defaultdict(list)
    for _ in range(rounds):
        label = {a: (label[a], tuple(sorted((o, label[n]) for o, n in nbrs[a]))) for a in label}
        per_mol = defaultdict(list)
        for (m, _a), lab in label.items():
            per_mol[m].append(repr(lab))
        for m, labs in per_mol.items():
            sigs[m].append(tuple(sorted(labs)))
    by_sig = defaultdict(list)
    for m, s in sigs.items():
        by_sig[tuple(s)].append(m)
    return {m: (min(ms), len(ms)) for ms in by_sig.values() for m in ms}


def test_duplicate_groups_match_exact_refinement(spark, sf_tiny):
    atoms = spark.read.parquet(f"{sf_tiny}/atoms.parquet").collect()
    bonds = spark.read.parquet(f"{sf_tiny}/bonds.parquet").collect()
    want = _brute_groups(atoms, bonds)
    got = {r["mol_id"]: (r["group_id"], r["group_size"]) for r in S.structure_duplicate_groups(spark, sf_tiny).collect()}
    assert got == want


def _made_up_graph(spark, perm):
    """Two made-up molecules: the same chain C-C(=O)-O with atom ids renumbered by ``perm``."""
    base = [("C", 3), ("C", 0), ("O", 0), ("O", 1)]
    bonds = [(0, 1, 1.0), (1, 2, 2.0), (1, 3, 1.0)]
    atoms = []
    for mol, p in ((1, list(range(4))), (2, perm)):
        for i, (el, h) in enumerate(base):
            atoms.append((mol, p[i], el, 0, h, False, False))
    brows = []
    for mol, p in ((1, list(range(4))), (2, perm)):
        for s, d, o in bonds:
            a, b = sorted((p[s], p[d]))
            brows.append((mol, a, b, o))
    a = spark.createDataFrame(atoms, "mol_id long, atom_id int, element string, charge int, implicit_h int, aromatic boolean, in_ring boolean")
    b = spark.createDataFrame(brows, "mol_id long, src int, dst int, bond_order double")
    return a, b


def test_similarity_matches_brute_force(spark, sf_tiny):
    fps = {r["mol_id"]: set(r["bits"]) for r in S.circular_fingerprints(spark, sf_tiny).collect()}
    got = S.similar_structure_search(spark, sf_tiny, k=3).collect()
    want = {}
    for m, bits in fps.items():
        scored = []
        for o, ob in fps.items():
            if o == m:
                continue
            sim = len(bits & ob) / len(bits | ob) if bits | ob else 0.0
            scored.append((-sim, o))
        want[m] = sorted(scored)[:3]
    by_mol = defaultdict(list)
    for r in got:
        by_mol[r["mol_id"]].append((r["rank"], r["similar_mol_id"], r["tanimoto"]))
    assert by_mol.keys() == want.keys()
    for m, rows in by_mol.items():
        rows.sort()
        assert [o for _, o, _ in rows] == [o for _, o in want[m]]
        for (_, _, t), (ns, _) in zip(rows, want[m]):
            assert t == pytest.approx(-ns, abs=1e-6)


def test_bit_provenance_names_a_setting_atom(spark, sf_tiny):
    prov = S.bit_provenance(spark, sf_tiny).collect()
    fp = {r["mol_id"]: set(r["bits"]) for r in S.circular_fingerprints(spark, sf_tiny, n_bits=1024).collect()}
    got = defaultdict(set)
    for r in prov:
        got[r["mol_id"]].add(r["bit"])
        assert 0 <= r["radius"] <= 2
    assert dict(got) == fp


def test_strict_policy_fails_naming_first_unusable(spark, sf_tiny, out_dir):
    with pytest.raises(S.UnusableStructureError, match=r"substance \d+"):
        S.invalid_structure_policy(spark, sf_tiny, strict=True, out_dir=out_dir)
    counts = spark.read.parquet(f"{out_dir}/counts").first()
    assert counts["n_kept"] > 0 and counts["n_skipped"] > 0


def test_a_bond_without_its_atom_stops_no_job(spark):
    """Two made-up oxygens, bonded to an atom that has no row: one piece, as in the reference SQL."""
    atoms, bonds = _made_up_graph(spark, [3, 0, 2, 1])
    atoms = atoms.where("mol_id = 1 AND atom_id IN (2, 3)")
    got = S.descriptors(atoms, bonds.where("mol_id = 1")).first()
    assert (got.heavy_atoms, got.n_bonds, got.n_components) == (2, 3, 1)
