"""Mix sources to target weights: whole copies first, then Pareto order sampling.

A source's target divided by its size says how often each of its documents is expected
in the mix.  The whole part is certain.  For the rest, documents are ranked by
their random odds divided by their inclusion odds, and taken in this order.  One that
doesn't fit what is left of the source's target is passed over, and the order goes on
behind it; in the end, one more document closes the gap as well as any can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliachem.session import checkpoint_root
from reliachem.sources.tables import read_table

#: Steps of the sampling order in which words are summed side by side.
STEPS = 1024


def word_count(text: Column) -> Column:
    """Runs without ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Split ``share`` of all words over sources by ``weight``, none above ``most`` times its ``source_size``.

    What a source can't take goes to the others by weight, until none is above.
    """
    level, total = 0.0, share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    room = most * F.col("source_size")
    while True:  # each turn caps further sources, or ends
        full = room <= level * F.col("weight")
        taken, weight = sources.agg(F.sum(F.when(full, room).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not weight or (total - taken) / weight <= level:
            break
        level = (total - taken) / weight
    return sources.withColumn("target", F.least(room, F.lit(level) * F.col("weight")).cast("double"))


def mix_sources(
    docs: DataFrame, weigh, share: float, *, most: float = 2.0, seed: int = 23, id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source", priority_col: str | None = None,
) -> DataFrame:
    """Say how many copies of each document go into a mix of ``share`` times all words.

    ``weigh`` takes a table of ``source`` and ``source_size`` and adds ``weight``.
    ``priority_col`` (positive, null: 1) makes documents of a source likelier in proportion.
    Returns one row per row of ``docs``: ``id_col``, ``text_hash``, ``size`` (words),
    ``source_size``, ``target`` (of its source) and ``copies``.  Null is a source of its
    own; texts without words get only certain copies.  The same rows and seed give the
    same mix; of equal rows, any may be the one taken more often.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col(f"`{text_col}`").cast("string")
    priority = F.coalesce(F.col(f"`{priority_col}`").cast("double"), F.lit(1.0)) if priority_col else F.lit(1.0)
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").cast("string").alias("source"), F.xxhash64(text).alias("text_hash"),
        word_count(text).alias("size"), priority.alias("priority")).checkpoint()
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("priority")).alias("weighed"))
    sources = source_targets(weigh(totals).checkpoint(), share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("whole", F.floor(rate)).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    sources = sources.select(F.col("source").alias("of"), "source_size", "weighed", "target", "whole", "rest").checkpoint()

    random = (F.shiftrightunsigned(F.xxhash64("id", "text_hash", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    chance = F.least(F.lit(1 - 1e-9), F.greatest(F.lit(1e-9), F.col("rest") * F.col("priority") / F.col("weighed")))
    ranked = rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn("random", random).withColumn("chance", chance)
    ranked = ranked.withColumn("rank", F.col("random") / (1 - F.col("random")) / (F.col("chance") / (1 - F.col("chance"))))
    ranked = ranked.withColumn("step", F.floor(STEPS * F.col("rank") / (1 + F.col("rank")))).drop("of", "random", "chance", "weighed", "priority")
    ranked = ranked.withColumn("extra", F.lit(False)).withColumn("gap", F.col("rest")).checkpoint()

    fits = ~F.col("extra") & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
    while not ranked.where(fits).isEmpty():  # the first in order always fits, so each turn takes some
        ranked = _take_in_order(ranked, fits).checkpoint()
    nearest = F.abs(F.col("gap") - F.col("size"))
    closing = ranked.where(~F.col("extra") & (F.col("size") > 0) & (nearest < F.col("gap"))).groupBy("source").agg(
        F.min(F.struct(nearest, "rank", "id", "text_hash")).alias("closing")).select(F.col("source").alias("of"), "closing")
    chosen = ranked.join(closing, F.col("source").eqNullSafe(F.col("of")), "left")
    last = F.coalesce(F.struct("rank", "id", "text_hash").eqNullSafe(F.struct("closing.rank", "closing.id", "closing.text_hash")), F.lit(False))
    extra = F.col("extra") | (F.col("closing").isNotNull() & last & (F.col("size") > 0))
    return chosen.select(
        F.col("id").alias(id_col), "text_hash", "size", "source_size", "target", (F.col("whole") + extra.cast("long")).alias("copies"))


def _take_in_order(ranked: DataFrame, fits: Column) -> DataFrame:
    """Of the rows that fit, mark those as ``extra`` that come before a source's ``gap`` is full, and lower the gap."""
    size = F.when(fits, F.col("size")).otherwise(0)
    steps = ranked.where(fits).groupBy("source", "step").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("step")) - F.col("words")
    steps = steps.select(F.col("source").alias("of"), F.col("step").alias("at"), "words", before.alias("before"))
    # Whole steps are taken or left; only the step in which the gap fills up is put in order.
    placed = ranked.join(steps, F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("at")), "left")
    whole, cut = F.col("before") + F.col("words") <= F.col("gap"), F.col("before") <= F.col("gap")
    inside = Window.partitionBy("source", "step").orderBy("rank", "id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    open_step = placed.where(fits & cut & ~whole)
    ordered = open_step.withColumn("taken", F.col("before") + F.sum(size).over(inside) <= F.col("gap"))
    others = placed.where(~F.coalesce(fits & cut & ~whole, F.lit(False))).withColumn("taken", F.coalesce(fits & whole, F.lit(False)))
    placed = ordered.unionByName(others).drop("of", "at", "words", "before")
    used = placed.where("taken").groupBy("source").agg(F.sum("size").alias("used")).select(F.col("source").alias("of"), "used")
    placed = placed.join(used, F.col("source").eqNullSafe(F.col("of")), "left")
    return placed.withColumn("gap", F.col("gap") - F.coalesce("used", F.lit(0))).withColumn("extra", F.col("extra") | F.col("taken")).drop("of", "used", "taken")


def repeat_documents(docs: DataFrame, mixed: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Repeat each document as often as ``mix_sources`` says, with the columns of ``docs``.

    Equal rows all follow the one that is taken most often.
    """
    copies = mixed.groupBy(F.col(f"`{id_col}`").alias("__id"), F.col("text_hash").alias("__hash")).agg(F.max("copies").alias("__copies"))
    text_hash = F.xxhash64(F.col(f"`{text_col}`").cast("string"))
    placed = docs.withColumn("__text_hash", text_hash).join(
        copies.where("__copies > 0"), F.col(f"`{id_col}`").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash")))
    return placed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(*[F.col(f"`{c}`") for c in docs.columns])


def repeating_weights(weights: list[float]):
    """Weights for sources in code point order, null last, starting over when they run out."""

    def weigh(sources: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
        values = F.array(*[F.lit(float(w)) for w in weights])
        return sources.withColumn("weight", F.element_at(values, (place % len(weights) + 1).cast("int")))

    return weigh


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A mix of half as many words again as there are, with sources weighing 3, 1, 2, and so on.

    Longer documents are likelier to be taken once more, so that fragments don't crowd the mix.
    """
    docs = read_table(spark, base_dir, "documents").withColumn("priority", 1 + F.log1p(F.coalesce(F.length("text"), F.lit(0))))
    mixed = mix_sources(docs, repeating_weights([3, 1, 2]), 1.5, priority_col="priority")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
