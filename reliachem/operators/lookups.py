"""Stored identifier-service responses: extract answers and pick the current one.

Two services answered registry-number queries.  Source 1 returns JSON with
the structure text at a fixed path; source 2 returns the structure as plain
text with trailing white space.  A response is usable when its status is 200
and it yields non-empty structure text.  The current answer of a key prefers
source 1 over source 2, and within a source the latest ``fetched_at``, then
the highest ``lookup_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliachem.functions.columns import blank_to_null, trim_ws

# JSON path of the structure text in source 1 answers.
JSON_STRUCTURE_PATH = "$.PropertyTable.Properties[0].IsomericSMILES"

JSON_SOURCE = 1
TEXT_SOURCE = 2


def json_text(body: Column, path: str) -> Column:
    """The string at ``path``; null if the body isn't valid JSON to its end, or holds no string there.

    Spark's JSON functions stop reading after the first value.  Inside brackets, and
    again inside braces, whatever follows that value makes the body invalid.
    """
    listed = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    keyed = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}")))
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(body), path, "variant"))
    return F.when(listed.isNotNull() & keyed.isNotNull() & (kind == "STRING"), F.get_json_object(body, path))


def response_value(status: Column, source: Column, body: Column) -> Column:
    """Structure text of one response, or null when the response fails."""
    return (
        F.when(status != 200, F.lit(None).cast("string"))
        .when(source == JSON_SOURCE, json_text(body, JSON_STRUCTURE_PATH))
        .when(source == TEXT_SOURCE, blank_to_null(body))
    )


def usable_answers(lookups: DataFrame, key: Column) -> DataFrame:
    """(key, smiles, source, fetched_at, lookup_id) of every usable response."""
    value = response_value(F.col("status"), F.col("source"), F.col("body"))
    return lookups.select(
        key.alias("key"),
        value.alias("smiles"),
        "source",
        "fetched_at",
        "lookup_id",
    ).where(F.col("smiles").isNotNull() & (F.length("smiles") > 0))


def current_answers(answers: DataFrame) -> DataFrame:
    """One row per key: the winning usable answer.

    ``max_by`` over a struct whose fields order the preference (lower source
    first, then later time, then higher id) is a partial aggregate, so a key
    answered millions of times is reduced inside each map task before the
    shuffle.
    """
    pref = F.struct(
        (-F.col("source")).alias("neg_source"),
        F.col("fetched_at"),
        F.col("lookup_id"),
    )
    best = answers.groupBy("key").agg(
        F.max_by(F.struct("smiles", "source", "fetched_at", "lookup_id"), pref).alias("w")
    )
    return best.select("key", "w.smiles", "w.source", "w.fetched_at", "w.lookup_id")


def trimmed_key(c: str) -> Column:
    """Registry text with white space trimmed from both ends."""
    return trim_ws(F.col(c))
