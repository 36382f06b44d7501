"""SimHash fingerprints: similar texts differ in few of 64 bits.

Each pair of neighbouring words has a 64-bit hash and votes for or against every bit,
as often as it occurs; the sign of the sum is the bit.  To find all fingerprints within
a Hamming radius r, the bits are cut into r + 2 blocks: whichever r bits differ, two
blocks are equal.  One table per pair of blocks, with those bits moved to the front as
the key, finds every match by an equality join.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliachem.session import checkpoint_root
from reliachem.sources.tables import read_table

BITS = 64
#: Two counters of 32 bits share a long: bits k and k + 32 are summed together.
LANES = (1 << 32) | 1
#: Bits in which the fingerprints of near copies differ at most.
RADIUS = 3


def term_hashes(text: Column) -> Column:
    """A hash for each word and its right neighbour."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    shifted = F.concat(F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), F.array(F.lit(0).cast("long")))
    return F.when(F.size(words) > 0, F.zip_with(hashes, shifted, lambda a, b: F.xxhash64(a, b))).otherwise(F.array().cast("array<bigint>"))


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """Add up the votes for each text: the columns ``keys``, which tell texts apart, and ``bits`` (long).

    A text without words has no votes, and all bits 0.  Equal texts have equal bits.
    """
    terms = texts.select(*keys, F.explode_outer(term_hashes(F.col(text_col))).alias("__term"))
    one = F.coalesce(F.col("__term"), F.lit(0))
    votes = [F.sum(F.shiftrightunsigned(one, k).bitwiseAND(F.lit(LANES))).alias(f"__v{k}") for k in range(32)]
    sums = terms.groupBy(*keys).agg(F.count("*").alias("__n"), *votes)
    bits = F.lit(0).cast("long")
    for k in range(32):
        low, high = F.col(f"__v{k}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"__v{k}", 32)
        for place, count in ((k, low), (k + 32, high)):
            value = (1 << place) - (1 << 64) * (place == 63)
            bits = bits.bitwiseOR(F.when(2 * count > F.col("__n"), F.lit(value)).otherwise(F.lit(0)).cast("long"))
    return sums.select(*keys, bits.alias("bits"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits that agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, rows: DataFrame, radius: int) -> DataFrame:
    """All pairs of different fingerprints at most ``radius`` bits apart.

    Both tables have a column ``bits``; repeated and null values in them count once
    and never.  Returns ``query_bits``, ``bits``, ``distance`` and ``n_rows`` (how many
    of ``rows`` have these bits), each pair once.  Join back on the bits to get from
    fingerprints to texts.
    """
    edges = [BITS * k // (radius + 2) for k in range(radius + 3)]
    blocks = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [F.lit(m - (1 << 64) * (m >> 63)).cast("long") for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col("bits").alias(name)).where(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("n_rows"))
        each = distinct.select(name, "n_rows", F.posexplode(F.array(*signed)).alias("table", "mask"))
        return each.select(name, "n_rows", "table", F.col(name).bitwiseAND(F.col("mask")).alias("key"))

    apart = F.col("query_bits").bitwiseXOR(F.col("bits"))
    first = F.coalesce(*[F.when(apart.bitwiseAND(m) == 0, k) for k, m in enumerate(signed)])
    pairs = tables(queries, "query_bits").drop("n_rows").join(tables(rows, "bits"), ["table", "key"])
    distance = F.bit_count(apart)
    return pairs.where((distance <= radius) & (distance > 0) & (first == F.col("table"))).select(
        "query_bits", "bits", distance.alias("distance"), "n_rows")


def count_near(rows: DataFrame, radius: int) -> DataFrame:
    """For each fingerprint in ``bits``, how many other rows have one at most ``radius`` bits apart, equal ones included (``n_near``)."""
    others = near_fingerprints(rows, rows, radius).select(F.col("query_bits").alias("bits"), F.col("n_rows").alias("n"))
    equal = rows.where(F.col("bits").isNotNull()).groupBy("bits").agg((F.count("*") - 1).alias("n"))
    return others.groupBy("bits").agg(F.sum("n").alias("n")).union(equal).groupBy("bits").agg(F.sum("n").alias("n_near"))


def in_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Place documents in ascending order of id: ``part`` and ``place`` in it, with ``id``, ``text`` and the ``next`` text.

    Parts are ranges of ids of about equal row counts.  The last document is followed
    by the first.  Null ids come first; equal ids go by their text.
    """
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    bounds = docs.agg(F.percentile_approx("id", [k / n_parts for k in range(1, n_parts)], 10_000)).first()[0] if n_parts > 1 else None
    part = F.lit(0)
    if bounds:
        at = F.array(*[F.lit(b) for b in sorted(set(bounds))])
        part = F.coalesce(F.size(F.filter(at, lambda b: b < F.col("id"))), F.lit(0))
    order = Window.partitionBy("part").orderBy("id", "text")
    placed = docs.withColumn("part", part).select(
        "part", "id", "text", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next"))
    return follow(placed, "text", "next")


def follow(placed: DataFrame, value: str, following: str) -> DataFrame:
    """Fill ``following`` at the end of each part with ``value`` at the start of the next one."""
    starts = placed.where("place = 1").select("part", value)
    around = Window.orderBy("part")  # one row per part
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = starts.select("part", F.coalesce(F.lead(value).over(around), F.first(value).over(whole)).alias("__start"))
    return placed.join(starts, "part").withColumn(following, F.coalesce(following, "__start")).drop("__start")


def edited_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how near they stay when the last quarter of the text is replaced.

    The replacement is the beginning of the next document, whose own fingerprint is
    given as a measure of texts that have nothing to do with each other.  ``n_near``
    counts the other documents, anywhere in the corpus, at most ``RADIUS`` bits away.
    """
    checkpoint_root(spark)
    placed = in_order(read_table(spark, base_dir, "documents"), "doc_id", "text")
    n_chars = F.char_length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - quarter), F.substring("next", F.lit(1), quarter))
    both = F.array(F.struct(F.lit(False).alias("edited"), F.col("text")), F.struct(F.lit(True).alias("edited"), edited.alias("text")))
    texts = placed.select("part", "place", "id", F.explode(both).alias("t")).select(
        "part", "place", "id", "t.edited", "t.text", F.char_length("t.text").cast("long").alias("n_chars"))
    digest = F.when(F.col("edited"), F.sha2("text", 256))
    marked = fingerprints(texts.withColumn("digest", digest), ["part", "place", "id", "edited", "n_chars", "digest"])
    rows = marked.groupBy("part", "place", "id").agg(
        F.max(F.when(~F.col("edited"), F.col("n_chars"))).alias("n_chars"), F.max("digest").alias("edited_sha256"),
        F.max(F.when(~F.col("edited"), F.col("bits"))).alias("bits"), F.max(F.when(F.col("edited"), F.col("bits"))).alias("edited_bits")).checkpoint()
    near = count_near(rows, RADIUS)
    after = F.lead("bits").over(Window.partitionBy("part").orderBy("place"))
    rows = follow(rows.withColumn("next_bits", after), "bits", "next_bits").join(near, "bits")
    as_text = [F.lpad(F.hex(c), 16, "0").alias(n) for c, n in (("bits", "fingerprint"), ("edited_bits", "edited_fingerprint"))]
    return rows.select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", *as_text, likeness(F.col("bits"), F.col("edited_bits")).alias("near_edited"),
        likeness(F.col("bits"), F.col("next_bits")).alias("near_next"), "n_near")
