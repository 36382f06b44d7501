"""Structure jobs over the atom and bond tables.

Hydrogen expansion, graph descriptors, atom neighbourhoods, duplicate
structure groups, the usable-structure policy, text-versus-graph
consistency, circular fingerprints and their bit provenance, structural
keys, and fingerprint similarity search.  None of them needs a chemistry
toolkit: each is a set of joins and aggregations over ``atoms`` and
``bonds``, so the largest molecule is spread over tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliachem.functions.columns import trim_ws
from reliachem.operators import fingerprints as FP
from reliachem.operators import graph as G
from reliachem.operators.set_similarity import similar_sets
from reliachem.session import new_work_dir
from reliachem.sources.result_store import write_table
from reliachem.sources.tables import read_table


def _graph(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "atoms"), read_table(spark, sf_dir, "bonds")


def hydrogen_expansion(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Implicit hydrogens as atoms of their own; the expanded bonds are written beside them."""
    atoms, bonds = _graph(spark, sf_dir)
    new_atoms, new_bonds = G.expand_hydrogens(atoms, bonds)
    out_dir = out_dir or new_work_dir(spark, "hydrogen_expansion")
    write_table(new_bonds, f"{out_dir}/bonds")
    return write_table(new_atoms, f"{out_dir}/atoms")


def descriptors(atoms: DataFrame, bonds: DataFrame) -> DataFrame:
    """Count and weight descriptors per molecule, pieces and rings included."""
    mass = F.create_map(*[x for e, m in G.ATOMIC_MASS.items() for x in (F.lit(e), F.lit(m))])
    per_mol = atoms.groupBy("mol_id").agg(
        F.count(F.lit(1)).alias("heavy_atoms"),
        F.sum("implicit_h").cast("long").alias("hydrogens"),
        F.count_if("aromatic").alias("aromatic_atoms"),
        F.count_if("in_ring").alias("ring_atoms"),
        F.count_if(F.col("element") == "C").alias("n_carbon"),
        F.count_if(F.col("element") == "N").alias("n_nitrogen"),
        F.count_if(F.col("element") == "O").alias("n_oxygen"),
        F.count_if(F.col("element").isin(*G.HALOGENS)).alias("n_halogen"),
        F.sum("charge").cast("long").alias("net_charge"),
        F.sum(F.element_at(mass, F.col("element")) + F.col("implicit_h") * F.lit(G.ATOMIC_MASS["H"])).alias("mol_weight"),
    )
    n_bonds = bonds.groupBy("mol_id").agg(F.count(F.lit(1)).alias("n_bonds"))
    comps = G.connected_components(atoms.select("mol_id", "atom_id"), bonds)
    pieces = comps.groupBy("mol_id").agg(F.count_distinct("component").alias("n_components"))
    d = per_mol.join(n_bonds, "mol_id", "left").join(pieces, "mol_id", "left")
    nb = F.coalesce("n_bonds", F.lit(0)).cast("long")
    return d.select(
        "mol_id",
        F.col("heavy_atoms").cast("long"),
        "hydrogens",
        nb.alias("n_bonds"),
        F.col("n_components").cast("long"),
        (nb - F.col("heavy_atoms") + F.col("n_components")).cast("long").alias("ring_count"),
        *[F.col(c).cast("long") for c in ["aromatic_atoms", "ring_atoms", "n_carbon", "n_nitrogen", "n_oxygen", "n_halogen"]],
        "net_charge",
        "mol_weight",
    )


def graph_descriptors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row of count and weight descriptors per molecule."""
    atoms, bonds = _graph(spark, sf_dir)
    return descriptors(atoms, bonds)


def atom_environments(spark: SparkSession, sf_dir: str, radius: int = 2) -> DataFrame:
    """Every atom's neighbours within ``radius`` bonds, with their shortest hop count."""
    atoms, bonds = _graph(spark, sf_dir)
    return G.environments(atoms.select("mol_id", "atom_id"), bonds, radius)


def duplicate_groups(atoms: DataFrame, bonds: DataFrame, rounds: int = 3) -> DataFrame:
    """(mol_id, group_id, group_size) of molecules indistinguishable by refinement."""
    initial = F.struct("element", "charge", "implicit_h", "aromatic")
    labels = G.refine_labels(atoms, bonds, initial, rounds).where(F.col("round") >= 1)
    sig = G.multiset_signature(labels)
    per_mol = sig.groupBy("mol_id").agg(F.array_sort(F.collect_list(F.struct("round", "s1", "s2", "n"))).alias("sig"))
    # One row per molecule: the signature holds one small struct per round.
    groups = per_mol.groupBy("sig").agg(F.min("mol_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return per_mol.join(groups, "sig").select("mol_id", "group_id", F.col("group_size").cast("long"))


def structure_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Molecules that three rounds of neighbourhood refinement cannot tell apart."""
    atoms, bonds = _graph(spark, sf_dir)
    return duplicate_groups(atoms, bonds)


class UnusableStructureError(ValueError):
    """A strict run met a substance without a structure graph."""


def structure_policy(substances: DataFrame, atoms: DataFrame) -> DataFrame:
    """(substance_id, usable, reason) by whether the substance has atom rows."""
    have = atoms.select(F.col("mol_id").alias("substance_id")).distinct().withColumn("_has", F.lit(True))
    s = substances.select("substance_id", "smiles").join(have, "substance_id", "left")
    usable = F.coalesce("_has", F.lit(False))
    blank = F.coalesce(F.length(trim_ws(F.col("smiles"))) == 0, F.lit(True))
    reason = F.when(usable, F.lit(None).cast("string")).when(blank, F.lit("no_structure")).otherwise(F.lit("unparsed"))
    return s.select("substance_id", usable.alias("usable"), reason.alias("reason"))


def apply_policy(policy: DataFrame, strict: bool, out_dir: str | None = None) -> DataFrame:
    """Write kept and skipped counts; in strict mode fail on the first unusable id."""
    spark = policy.sparkSession
    out_dir = out_dir or new_work_dir(spark, "structure_policy")
    saved = write_table(policy, f"{out_dir}/policy")
    counts = saved.agg(
        F.count_if("usable").alias("n_kept"),
        F.count_if(~F.col("usable")).alias("n_skipped"),
    )
    write_table(counts, f"{out_dir}/counts")
    if strict:
        bad = saved.where(~F.col("usable")).agg(F.min("substance_id")).first()[0]
        if bad is not None:
            raise UnusableStructureError(f"substance {bad} has no usable structure")
    return saved


def invalid_structure_policy(spark: SparkSession, sf_dir: str, strict: bool = False, out_dir: str | None = None) -> DataFrame:
    """Usable and rejected substances with reasons; counts written, strict mode fails."""
    policy = structure_policy(read_table(spark, sf_dir, "substances"), read_table(spark, sf_dir, "atoms"))
    return apply_policy(policy, strict, out_dir)


# Atom tokens of structure text: bracket groups, the two-letter organic
# elements, then single-letter organic and aromatic elements.
TEXT_ATOM_PATTERN = r"\[[^\]]*\]|Cl|Br|[BCNOPSFI]|[bcnops]"
# Element of a bracket group: after any isotope digits, before charge or H count.
BRACKET_ELEMENT_PATTERN = r"^\[[0-9]*([A-Z][a-z]?|[a-z][a-z]?)"


def text_elements(smiles_col: str) -> F.Column:
    """Element symbols of the atoms written in structure text, aromatic ones upper-cased."""
    tokens = F.regexp_extract_all(trim_ws(F.col(smiles_col)), F.lit(TEXT_ATOM_PATTERN), 0)

    def element(t):
        inner = F.regexp_extract(t, BRACKET_ELEMENT_PATTERN, 1)
        sym = F.when(F.substring(t, 1, 1) == "[", inner).otherwise(t)
        return F.concat(F.upper(F.substring(sym, 1, 1)), F.substring(sym, 2, 2))

    return F.transform(tokens, element)


def text_consistency(substances: DataFrame, atoms: DataFrame) -> DataFrame:
    """(substance_id, text_atoms, graph_atoms, consistent) for usable structure texts."""
    s = substances.where(F.length(trim_ws(F.col("smiles"))) > 0).select("substance_id", text_elements("smiles").alias("els"))
    graph_counts = atoms.groupBy(F.col("mol_id").alias("substance_id"), "element").agg(F.count(F.lit(1)).alias("g"))
    graph_tot = graph_counts.groupBy("substance_id").agg(F.sum("g").alias("graph_atoms"))
    s = s.join(graph_tot, "substance_id")
    text_counts = s.select("substance_id", F.explode("els").alias("element")).groupBy("substance_id", "element").agg(
        F.count(F.lit(1)).alias("t")
    )
    both = text_counts.join(graph_counts.join(s.select("substance_id"), "substance_id", "left_semi"), ["substance_id", "element"], "full")
    agree = both.groupBy("substance_id").agg(F.bool_and(F.coalesce(F.col("t"), F.lit(0)) == F.coalesce(F.col("g"), F.lit(0))).alias("same"))
    out = s.select(
        "substance_id",
        F.size("els").cast("long").alias("text_atoms"),
        F.col("graph_atoms").cast("long"),
    ).join(agree, "substance_id", "left")
    return out.select(
        "substance_id",
        "text_atoms",
        "graph_atoms",
        ((F.col("text_atoms") == F.col("graph_atoms")) & F.coalesce("same", F.lit(True))).alias("consistent"),
    )


def structure_text_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether structure text and atom rows agree on atom and element counts."""
    return text_consistency(read_table(spark, sf_dir, "substances"), read_table(spark, sf_dir, "atoms"))


def circular_fingerprints(spark: SparkSession, sf_dir: str, n_bits: int = FP.N_BITS) -> DataFrame:
    """2,048-bit circular fingerprints (radius 0 to 2) as sorted set-bit arrays."""
    atoms, bonds = _graph(spark, sf_dir)
    return FP.fingerprints(FP.environment_bits(atoms, bonds, n_bits))


def bit_provenance(spark: SparkSession, sf_dir: str, n_bits: int = FP.PROVENANCE_BITS) -> DataFrame:
    """For each set bit of a 1,024-bit fingerprint, the first atom and radius that set it."""
    atoms, bonds = _graph(spark, sf_dir)
    return FP.first_setters(FP.environment_bits(atoms, bonds, n_bits))


def structural_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """166 structural-key bits per molecule, as sorted numbers of the rules met."""
    atoms, bonds = _graph(spark, sf_dir)
    comps = G.connected_components(atoms.select("mol_id", "atom_id"), bonds)
    counts = FP.key_feature_counts(atoms, bonds, comps)
    return FP.structural_keys(counts, atoms.select("mol_id").distinct())


def similar_structure_search(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Each molecule's k most similar other molecules by Tanimoto overlap of circular bits."""
    atoms, bonds = _graph(spark, sf_dir)
    work = new_work_dir(spark, "similarity")
    fps = write_table(FP.fingerprints(FP.environment_bits(atoms, bonds)), f"{work}/fingerprints")
    top = FP.most_similar(fps, k)
    return top.select(
        F.col("query_id").alias("mol_id"),
        "rank",
        F.col("neighbour_id").alias("similar_mol_id"),
        (1.0 - F.col("distance")).alias("tanimoto"),
    )


# --------------------------------------------------------------- reference SQL

HYDROGEN_EXPANSION_SQL = """
WITH top AS (SELECT mol_id, max(atom_id) AS max_id FROM atoms GROUP BY mol_id),
placed AS (
  SELECT a.mol_id, a.atom_id, a.implicit_h, t.max_id,
         coalesce(sum(a.implicit_h) OVER (PARTITION BY a.mol_id ORDER BY a.atom_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM atoms a JOIN top t USING (mol_id)
)
SELECT mol_id, atom_id, element, charge, false AS is_added FROM atoms
UNION ALL
SELECT mol_id, CAST(max_id + before + g.i AS INTEGER) AS atom_id, 'H', 0, true
FROM placed, LATERAL (SELECT unnest(range(1, implicit_h + 1)) AS i) g
WHERE implicit_h > 0
"""

GRAPH_DESCRIPTORS_SQL = """
WITH RECURSIVE edges AS (
  SELECT mol_id, src AS a, dst AS b FROM bonds UNION ALL SELECT mol_id, dst, src FROM bonds
),
reach(mol_id, atom_id, other) AS (
  SELECT mol_id, atom_id, atom_id FROM atoms
  UNION
  SELECT r.mol_id, r.atom_id, e.b FROM reach r JOIN edges e ON e.mol_id = r.mol_id AND e.a = r.other
),
comp AS (SELECT mol_id, atom_id, min(other) AS c FROM reach GROUP BY mol_id, atom_id),
pieces AS (SELECT mol_id, count(DISTINCT c) AS n_components FROM comp GROUP BY mol_id),
nb AS (SELECT mol_id, count(*) AS n_bonds FROM bonds GROUP BY mol_id),
m AS (
  SELECT mol_id, count(*) AS heavy_atoms, sum(implicit_h) AS hydrogens,
         count(*) FILTER (WHERE aromatic) AS aromatic_atoms, count(*) FILTER (WHERE in_ring) AS ring_atoms,
         count(*) FILTER (WHERE element = 'C') AS n_carbon, count(*) FILTER (WHERE element = 'N') AS n_nitrogen,
         count(*) FILTER (WHERE element = 'O') AS n_oxygen,
         count(*) FILTER (WHERE element IN ('F', 'Cl', 'Br')) AS n_halogen,
         sum(charge) AS net_charge,
         sum(CASE element WHEN 'H' THEN 1.008 WHEN 'C' THEN 12.011 WHEN 'N' THEN 14.007 WHEN 'O' THEN 15.999
                          WHEN 'F' THEN 18.998 WHEN 'Na' THEN 22.990 WHEN 'P' THEN 30.974 WHEN 'S' THEN 32.06
                          WHEN 'Cl' THEN 35.45 WHEN 'Br' THEN 79.904 END + implicit_h * 1.008) AS mol_weight
  FROM atoms GROUP BY mol_id
)
SELECT m.mol_id, m.heavy_atoms, CAST(m.hydrogens AS BIGINT) AS hydrogens, coalesce(nb.n_bonds, 0) AS n_bonds,
       p.n_components, coalesce(nb.n_bonds, 0) - m.heavy_atoms + p.n_components AS ring_count,
       m.aromatic_atoms, m.ring_atoms, m.n_carbon, m.n_nitrogen, m.n_oxygen, m.n_halogen,
       CAST(m.net_charge AS BIGINT) AS net_charge, CAST(m.mol_weight AS DOUBLE) AS mol_weight
FROM m LEFT JOIN nb USING (mol_id) JOIN pieces p USING (mol_id)
"""

ATOM_ENVIRONMENTS_SQL = """
WITH edges AS (SELECT mol_id, src AS a, dst AS b FROM bonds UNION ALL SELECT mol_id, dst, src FROM bonds),
h0 AS (SELECT mol_id, atom_id, atom_id AS o, 0 AS hops FROM atoms),
h1 AS (SELECT h.mol_id, h.atom_id, e.b AS o, 1 AS hops FROM h0 h JOIN edges e ON e.mol_id = h.mol_id AND e.a = h.o),
h2 AS (SELECT h.mol_id, h.atom_id, e.b AS o, 2 AS hops FROM h1 h JOIN edges e ON e.mol_id = h.mol_id AND e.a = h.o),
allh AS (SELECT * FROM h0 UNION ALL SELECT * FROM h1 UNION ALL SELECT * FROM h2)
SELECT mol_id, atom_id, o AS other_atom_id, CAST(min(hops) AS INTEGER) AS hops FROM allh GROUP BY mol_id, atom_id, o
"""

INVALID_STRUCTURE_POLICY_SQL = r"""
WITH have AS (SELECT DISTINCT mol_id FROM atoms)
SELECT s.substance_id, h.mol_id IS NOT NULL AS usable,
       CASE WHEN h.mol_id IS NOT NULL THEN NULL
            WHEN s.smiles IS NULL OR regexp_replace(s.smiles, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') = '' THEN 'no_structure'
            ELSE 'unparsed' END AS reason
FROM substances s LEFT JOIN have h ON h.mol_id = s.substance_id
"""

STRUCTURE_TEXT_CONSISTENCY_SQL = r"""
WITH s AS (
  SELECT substance_id, regexp_extract_all(regexp_replace(smiles, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
                                          '\[[^\]]*\]|Cl|Br|[BCNOPSFI]|[bcnops]') AS toks
  FROM substances
  WHERE length(regexp_replace(smiles, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) > 0
    AND substance_id IN (SELECT mol_id FROM atoms)
),
t AS (
  SELECT substance_id, len(toks) AS text_atoms, unnest(toks) AS tok FROM s
),
te AS (
  SELECT substance_id, text_atoms,
         CASE WHEN left(tok, 1) = '[' THEN regexp_extract(tok, '^\[[0-9]*([A-Z][a-z]?|[a-z][a-z]?)', 1) ELSE tok END AS sym
  FROM t
),
tc AS (
  SELECT substance_id, upper(left(sym, 1)) || substr(sym, 2, 2) AS element, count(*) AS n FROM te GROUP BY ALL
),
gc AS (SELECT mol_id AS substance_id, element, count(*) AS n FROM atoms GROUP BY ALL),
cmp AS (
  SELECT coalesce(tc.substance_id, gc.substance_id) AS substance_id,
         bool_and(coalesce(tc.n, 0) = coalesce(gc.n, 0)) AS same
  FROM tc FULL JOIN (SELECT * FROM gc WHERE substance_id IN (SELECT substance_id FROM s)) gc
    ON tc.substance_id = gc.substance_id AND tc.element = gc.element
  GROUP BY 1
)
SELECT s.substance_id, CAST(len(s.toks) AS BIGINT) AS text_atoms, g.graph_atoms,
       len(s.toks) = g.graph_atoms AND coalesce(c.same, true) AS consistent
FROM s JOIN (SELECT substance_id, sum(n) AS graph_atoms FROM gc GROUP BY 1) g USING (substance_id)
LEFT JOIN cmp c USING (substance_id)
"""


def close_relatives_of_other_classes(atoms: DataFrame, bonds: DataFrame, classes: DataFrame, share: float = 0.5) -> DataFrame:
    """Molecules with a close structural relative in another class, and the closest such relative.

    A molecule's set holds the different labels of its atoms before and after one and two
    rounds of refinement; relatives share at least ``share`` of their joint labels.
    ``classes`` has ``mol_id`` and ``bcf_class``.  Molecules with equal sets are compared
    as one, and counted one by one.
    """
    work = new_work_dir(atoms.sparkSession, "relatives")
    labels = G.refine_labels(atoms, bonds, F.struct("element", "charge", "implicit_h", "aromatic"), 2)
    items = F.array_sort(F.collect_set(F.xxhash64("round", "label")))
    molecules = labels.join(classes, "mol_id").groupBy("mol_id", "bcf_class").agg(items.alias("items"))
    molecules = write_table(molecules, f"{work}/molecules")
    sets = write_table(molecules.groupBy("items").agg(F.min("mol_id").alias("set_id")), f"{work}/sets")
    members = write_table(molecules.join(sets, "items").select("mol_id", "bcf_class", "set_id"), f"{work}/members")

    of_class = members.groupBy("set_id", "bcf_class").agg(F.count(F.lit(1)).alias("n"), F.min("mol_id").alias("first_id"))
    near = similar_sets(sets, share).unionByName(sets.select("set_id", F.col("set_id").alias("other_id"), F.lit(1.0).alias("similarity")))
    near = near.join(of_class.withColumnRenamed("set_id", "other_id"), "other_id")
    closest = F.min(F.struct((-F.col("similarity")).alias("unlike"), F.col("first_id").alias("mol_id")))
    near = near.groupBy("set_id", F.col("bcf_class").alias("other_class")).agg(F.sum("n").alias("n"), closest.alias("closest"))

    other = F.col("other_class") != F.col("bcf_class")
    best = F.min(F.when(other, F.struct("closest.unlike", "closest.mol_id", "other_class"))).alias("best")
    found = members.join(near, "set_id").groupBy("mol_id", "bcf_class").agg(
        (F.sum("n") - 1).alias("n_similar"), F.sum(F.when(other, F.col("n"))).alias("n_similar_other_class"), best)
    return found.where("best is not null").select(
        "mol_id", "bcf_class", "n_similar", "n_similar_other_class", F.col("best.mol_id").alias("other_mol_id"),
        F.col("best.other_class").alias("other_class"), (-F.col("best.unlike")).alias("similarity"))


def activity_cliffs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Molecules whose close structural relatives belong to another class, to review doubtful labels."""
    atoms, bonds = _graph(spark, sf_dir)
    known = read_table(spark, sf_dir, "substances").where(F.col("bcf_class").isin(1, 2, 3))
    return close_relatives_of_other_classes(atoms, bonds, known.select(F.col("substance_id").alias("mol_id"), "bcf_class"))
