"""Profiling, cleaning and identifier-resolution jobs over the registry tables.

These are the checks the preparation runs before any model sees the data:
gap counts before and after imputation, the report of columns with gaps,
duplicate rows, distinct and constant columns, incomplete rows, complete
registry rows, label frequencies, the nitrogen flag, answers extracted from
stored service responses, structure resolution per substance, and the
agreement checks between saved model bundles and the descriptor table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliachem.functions.columns import nan_to_null, trim_ws
from reliachem.operators import lookups as L
from reliachem.operators import profiling as PR
from reliachem.session import new_work_dir
from reliachem.sources.result_store import write_table
from reliachem.sources.tables import LABEL_COLUMN, descriptor_features, read_table

# Largest number of distinct labels a class column may hold; more means the
# column is not a class label and the label checks refuse to run.
MAX_LABELS = 10_000


def _descriptors(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, list[str]]:
    rows = read_table(spark, sf_dir, "descriptor_rows")
    return rows, descriptor_features(rows)


def column_gap_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing values per descriptor column, before and after whole-table mean imputation."""
    rows, features = _descriptors(spark, sf_dir)
    before = PR.missing_counts(rows, features)
    imputed = PR.mean_imputed(rows.select(*features), features, PR.finite_means(rows, features))
    after = PR.missing_counts(imputed, features).select("feature", F.col("n_missing").alias("n_missing_after_impute"))
    return before.join(after, "feature").select("feature", "feature_idx", "n_missing", "n_missing_after_impute", "n_rows")


def missing_feature_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Descriptor columns with gaps, most gaps first, then table order."""
    rows, features = _descriptors(spark, sf_dir)
    gaps = PR.missing_counts(rows, features).where(F.col("n_missing") > 0)
    # One row per column: this window spans a few dozen rows, not the table.
    w = Window.orderBy(F.desc("n_missing"), "feature_idx")
    return gaps.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "feature",
        F.col("n_missing").alias("missing_row_count"),
    )


def duplicate_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registry rows equal to an earlier row in every column but the id; none removed."""
    return PR.duplicate_summary(read_table(spark, sf_dir, "substances"), "substance_id")


def distinct_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct non-null, non-NaN values of each descriptor column."""
    rows, features = _descriptors(spark, sf_dir)
    return PR.distinct_counts(rows, features)


def approximate_distinct_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """HyperLogLog distinct counts of each descriptor column, in one pass."""
    rows, features = _descriptors(spark, sf_dir)
    return PR.approximate_distinct_counts(rows, features)


def constant_columns(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Descriptor columns with a single non-missing value; writes the table without them."""
    rows, features = _descriptors(spark, sf_dir)
    consts = PR.constant_columns(rows, features)
    out_dir = out_dir or new_work_dir(spark, "constant_columns")
    saved = write_table(consts, f"{out_dir}/constant_columns")
    dropped = [r["feature"] for r in saved.select("feature").collect()]
    write_table(rows.drop(*dropped), f"{out_dir}/descriptor_table")
    return saved


def incomplete_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows with a null or NaN anywhere, showing only the columns that have gaps."""
    rows, features = _descriptors(spark, sf_dir)
    gap_cols = PR.gap_features(rows, features)
    entries = [F.struct(F.lit(f).alias("k"), nan_to_null(F.col(f)).alias("v")) for f in gap_cols]
    gaps = F.map_from_entries(F.array(*entries)) if entries else F.create_map().cast("map<string,double>")
    dtypes = dict(rows.dtypes)
    return rows.where(PR.any_missing(rows.columns, dtypes)).select("substance_id", "cas", "bcf_class", gaps.alias("gaps"))


def complete_substances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registry rows without a null or NaN in any column; blank text is a value."""
    subs = read_table(spark, sf_dir, "substances")
    return subs.where(~PR.any_missing(subs.columns, dict(subs.dtypes)))


def label_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per class label (null included) with share and 0-based label index."""
    subs = read_table(spark, sf_dir, "substances")
    counts = subs.groupBy(LABEL_COLUMN).agg(F.count(F.lit(1)).alias("n_rows"))
    # The windows run over the few label rows left after aggregation.
    total = F.sum("n_rows").over(Window.partitionBy())
    idx = F.dense_rank().over(Window.partitionBy(F.col(LABEL_COLUMN).isNull()).orderBy(LABEL_COLUMN)) - 1
    return counts.select(
        LABEL_COLUMN,
        "n_rows",
        (F.col("n_rows") / total).alias("share"),
        F.when(F.col(LABEL_COLUMN).isNotNull(), idx).cast("int").alias("label_index"),
    )


def nitrogen_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """True when the structure text contains a capital N; a missing structure is false."""
    subs = read_table(spark, sf_dir, "substances")
    return subs.select("substance_id", F.coalesce(F.col("smiles").contains("N"), F.lit(False)).alias("has_n"))


def lookup_body_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Structure text of every stored response, null when it failed."""
    lk = read_table(spark, sf_dir, "id_lookups")
    return lk.select("lookup_id", L.response_value(F.col("status"), F.col("source"), F.col("body")).alias("value"))


def resolve_structures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each substance's structure: latest usable source 1 answer, else source 2, else null."""
    subs = read_table(spark, sf_dir, "substances")
    lk = read_table(spark, sf_dir, "id_lookups")
    best = L.current_answers(L.usable_answers(lk, L.trimmed_key("query_id")))
    q = subs.select("substance_id", trim_ws(F.col("cas")).alias("query_text"))
    return q.join(best, q["query_text"] == best["key"], "left").select(
        "substance_id",
        "query_text",
        F.col("smiles").alias("resolved_smiles"),
        F.col("source").alias("resolved_by"),
    )


def _distinct_labels(rows: DataFrame) -> list[int]:
    labels = rows.where(F.col(LABEL_COLUMN).isNotNull()).select(LABEL_COLUMN).distinct().limit(MAX_LABELS + 1).collect()
    if len(labels) > MAX_LABELS:
        raise ValueError(f"{LABEL_COLUMN} has more than {MAX_LABELS} distinct values; it is not a class label")
    return sorted(r[0] for r in labels)


def contract_violations(rows: DataFrame, bundles: DataFrame) -> DataFrame:
    """Missing columns and label mismatches of a table against each bundle."""
    spark = rows.sparkSession
    columns = spark.createDataFrame([(c,) for c in rows.columns], "name string")
    needed = bundles.select("bundle_id", F.explode(F.array_union("feature_names", F.array(F.lit(LABEL_COLUMN)))).alias("name"))
    missing = needed.join(F.broadcast(columns), "name", "left_anti").select(
        "bundle_id", F.lit("missing_column").alias("kind"), F.col("name").alias("detail")
    )
    data_labels = F.array(*[F.lit(v).cast("int") for v in _distinct_labels(rows)])
    unexpected = bundles.select("bundle_id", F.explode(F.array_except(data_labels, "class_labels")).alias("label"))
    absent = bundles.select("bundle_id", F.explode(F.array_except("class_labels", data_labels)).alias("label"))
    labels = unexpected.withColumn("kind", F.lit("unexpected_label")).unionByName(absent.withColumn("kind", F.lit("absent_label")))
    labels = labels.select("bundle_id", "kind", F.col("label").cast("string").alias("detail"))
    return missing.unionByName(labels)


def dataset_contract_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each bundle's required columns and exact label set, checked against the descriptor table."""
    return contract_violations(read_table(spark, sf_dir, "descriptor_rows"), read_table(spark, sf_dir, "bundles"))


def agreement_violations(bundles: DataFrame) -> DataFrame:
    """Positions where a bundle's names or labels differ from the first bundle's."""
    ref = bundles.orderBy("bundle_id").select("bundle_id", "feature_names", "class_labels").first()
    others = bundles.where(F.col("bundle_id") != ref["bundle_id"])
    parts = []
    for field, values in (("feature_names", list(ref["feature_names"])), ("class_labels", [str(v) for v in ref["class_labels"]])):
        expected = F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")
        found = F.transform(F.col(field), lambda x: x.cast("string"))
        n = F.greatest(F.size(found), F.lit(len(values)))
        per_pos = others.select(
            "bundle_id",
            found.alias("found_all"),
            F.explode(F.sequence(F.lit(0), n - 1)).alias("position"),
        ).where(F.col("position") >= 0)
        parts.append(
            per_pos.select(
                "bundle_id",
                F.lit(field).alias("field"),
                F.col("position").cast("int").alias("position"),
                F.try_element_at(expected, F.col("position") + 1).alias("expected"),
                F.try_element_at(F.col("found_all"), F.col("position") + 1).alias("found"),
            ).where(~F.col("expected").eqNullSafe(F.col("found")))
        )
    return parts[0].unionByName(parts[1])


def bundle_agreement_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feature names and labels of each bundle compared, position by position, with the first bundle."""
    return agreement_violations(read_table(spark, sf_dir, "bundles"))


# --------------------------------------------------------------- reference SQL

_FEATURES_CTE = """
feature_names AS (
  SELECT column_name AS feature, CAST(ordinal_position - 6 AS INTEGER) AS feature_idx
  FROM information_schema.columns
  WHERE table_name = 'descriptor_rows' AND ordinal_position > 5
),
long_values AS (
  SELECT substance_id, feature, v
  FROM (UNPIVOT descriptor_rows ON COLUMNS(* EXCLUDE (substance_id, cas, qsar_ready_smiles, mol, bcf_class))
        INTO NAME feature VALUE v)
),
n AS (SELECT count(*) AS n_rows FROM descriptor_rows)"""

_GAPS_CTE = f"""{_FEATURES_CTE},
gaps AS (
  SELECT f.feature, f.feature_idx, n.n_rows - coalesce(p.n_ok, 0) AS n_missing, n.n_rows
  FROM feature_names f CROSS JOIN n
  LEFT JOIN (SELECT feature, count(*) FILTER (WHERE isfinite(v)) AS n_ok FROM long_values GROUP BY feature) p
  USING (feature)
)"""

COLUMN_GAP_COUNTS_SQL = f"""
WITH {_GAPS_CTE}
SELECT feature, feature_idx, n_missing, CAST(0 AS BIGINT) AS n_missing_after_impute, n_rows FROM gaps
"""

MISSING_FEATURE_REPORT_SQL = f"""
WITH {_GAPS_CTE}
SELECT CAST(row_number() OVER (ORDER BY n_missing DESC, feature_idx) AS INTEGER) AS rank,
       feature, n_missing AS missing_row_count
FROM gaps WHERE n_missing > 0
"""

DUPLICATE_ROW_COUNT_SQL = """
WITH g AS (
  SELECT count(*) AS m FROM substances
  GROUP BY cas, smiles, bcf_class, set_name, log_bcf, log_kow, nhm, pipc09, pcd, x2av, mlogp, on1v,
           n_072, b02_c_n, f04_c_o
)
SELECT sum(m) AS n_rows, sum(m - 1) AS n_duplicates, sum(m) - sum(m - 1) AS n_distinct FROM g
"""

DISTINCT_VALUE_COUNTS_SQL = f"""
WITH {_FEATURES_CTE}
SELECT f.feature, coalesce(d.n_distinct, 0) AS n_distinct
FROM feature_names f
LEFT JOIN (SELECT feature, count(DISTINCT v + 0.0) FILTER (WHERE NOT isnan(v)) AS n_distinct
           FROM long_values GROUP BY feature) d USING (feature)
"""

CONSTANT_COLUMNS_SQL = f"""
WITH {_FEATURES_CTE}
SELECT feature, min(v) AS value FROM long_values WHERE NOT isnan(v)
GROUP BY feature HAVING min(v) = max(v)
"""

INCOMPLETE_ROWS_SQL = f"""
WITH {_FEATURES_CTE},
ok AS (SELECT feature, count(*) FILTER (WHERE NOT isnan(v)) AS n_ok FROM long_values GROUP BY feature),
gap_features AS (
  SELECT f.feature, f.feature_idx FROM feature_names f CROSS JOIN n
  LEFT JOIN ok USING (feature) WHERE coalesce(ok.n_ok, 0) < n.n_rows
),
row_ok AS (SELECT substance_id, count(*) FILTER (WHERE NOT isnan(v)) AS n_ok FROM long_values GROUP BY substance_id),
bad AS (
  SELECT d.substance_id, d.cas, d.bcf_class FROM descriptor_rows d LEFT JOIN row_ok r USING (substance_id)
  WHERE d.cas IS NULL OR d.qsar_ready_smiles IS NULL OR d.mol IS NULL OR d.bcf_class IS NULL
     OR coalesce(r.n_ok, 0) < (SELECT count(*) FROM feature_names)
)
SELECT b.substance_id, b.cas, b.bcf_class,
       map_from_entries(list(struct_pack(k := g.feature, v := CASE WHEN isnan(l.v) THEN NULL ELSE l.v END)
                             ORDER BY g.feature_idx)) AS gaps
FROM bad b CROSS JOIN gap_features g
LEFT JOIN long_values l ON l.substance_id = b.substance_id AND l.feature = g.feature
GROUP BY b.substance_id, b.cas, b.bcf_class
"""

COMPLETE_SUBSTANCES_SQL = """
SELECT * FROM substances
WHERE substance_id IS NOT NULL AND cas IS NOT NULL AND smiles IS NOT NULL AND bcf_class IS NOT NULL
  AND set_name IS NOT NULL
  AND coalesce(NOT isnan(log_bcf), false) AND coalesce(NOT isnan(log_kow), false)
  AND coalesce(NOT isnan(nhm), false) AND coalesce(NOT isnan(pipc09), false) AND coalesce(NOT isnan(pcd), false)
  AND coalesce(NOT isnan(x2av), false) AND coalesce(NOT isnan(mlogp), false) AND coalesce(NOT isnan(on1v), false)
  AND coalesce(NOT isnan(n_072), false) AND coalesce(NOT isnan(b02_c_n), false)
  AND coalesce(NOT isnan(f04_c_o), false)
"""

LABEL_FREQUENCIES_SQL = """
WITH c AS (SELECT bcf_class, count(*) AS n_rows FROM substances GROUP BY bcf_class)
SELECT bcf_class, n_rows, n_rows / sum(n_rows) OVER () AS share,
       CASE WHEN bcf_class IS NOT NULL
            THEN CAST(dense_rank() OVER (ORDER BY bcf_class NULLS LAST) - 1 AS INTEGER) END AS label_index
FROM c
"""

NITROGEN_FLAG_SQL = """
SELECT substance_id, coalesce(contains(smiles, 'N'), false) AS has_n FROM substances
"""

_VALUE_EXPR = r"""
CASE WHEN status <> 200 THEN NULL
     WHEN source = 1 THEN CASE WHEN json_valid(body)
                               THEN json_extract_string(body, '$.PropertyTable.Properties[0].IsomericSMILES') END
     WHEN source = 2 THEN nullif(regexp_replace(body, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '')
END"""

LOOKUP_BODY_VALUES_SQL = f"SELECT lookup_id, {_VALUE_EXPR} AS value FROM id_lookups"

RESOLVE_STRUCTURES_SQL = rf"""
WITH v AS (
  SELECT regexp_replace(query_id, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS key, {_VALUE_EXPR} AS smiles,
         source, fetched_at, lookup_id
  FROM id_lookups
),
u AS (SELECT * FROM v WHERE smiles IS NOT NULL AND length(smiles) > 0),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY source, fetched_at DESC, lookup_id DESC) AS r FROM u
  ) WHERE r = 1
)
SELECT s.substance_id, regexp_replace(s.cas, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS query_text,
       b.smiles AS resolved_smiles, b.source AS resolved_by
FROM substances s
LEFT JOIN best b ON b.key = regexp_replace(s.cas, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')
"""

DATASET_CONTRACT_VIOLATIONS_SQL = """
WITH cols AS (SELECT column_name FROM information_schema.columns WHERE table_name = 'descriptor_rows'),
need AS (SELECT DISTINCT bundle_id, unnest(list_append(feature_names, 'bcf_class')) AS name FROM bundles),
labels AS (SELECT DISTINCT bcf_class AS label FROM descriptor_rows WHERE bcf_class IS NOT NULL),
expected AS (SELECT DISTINCT bundle_id, unnest(class_labels) AS label FROM bundles)
SELECT bundle_id, 'missing_column' AS kind, name AS detail FROM need
WHERE name NOT IN (SELECT column_name FROM cols)
UNION ALL
SELECT b.bundle_id, 'unexpected_label', CAST(l.label AS VARCHAR) FROM bundles b CROSS JOIN labels l
WHERE NOT list_contains(b.class_labels, l.label)
UNION ALL
SELECT bundle_id, 'absent_label', CAST(label AS VARCHAR) FROM expected
WHERE label NOT IN (SELECT label FROM labels)
"""

BUNDLE_AGREEMENT_VIOLATIONS_SQL = """
WITH ref AS (SELECT * FROM bundles ORDER BY bundle_id LIMIT 1),
others AS (SELECT * FROM bundles WHERE bundle_id <> (SELECT bundle_id FROM ref)),
names AS (
  SELECT o.bundle_id, 'feature_names' AS field, CAST(t.p AS INTEGER) AS position,
         r.feature_names[t.p + 1] AS expected, o.feature_names[t.p + 1] AS found
  FROM others o CROSS JOIN ref r,
       LATERAL (SELECT unnest(range(greatest(len(o.feature_names), len(r.feature_names)))) AS p) t
),
labs AS (
  SELECT o.bundle_id, 'class_labels' AS field, CAST(t.p AS INTEGER) AS position,
         CAST(r.class_labels[t.p + 1] AS VARCHAR) AS expected, CAST(o.class_labels[t.p + 1] AS VARCHAR) AS found
  FROM others o CROSS JOIN ref r,
       LATERAL (SELECT unnest(range(greatest(len(o.class_labels), len(r.class_labels)))) AS p) t
)
SELECT * FROM names WHERE expected IS DISTINCT FROM found
UNION ALL
SELECT * FROM labs WHERE expected IS DISTINCT FROM found
"""
