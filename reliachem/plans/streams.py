"""Streaming jobs over the project tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reliachem.session import new_work_dir
from reliachem.streaming import lookups as SL


def lookup_stream_resolution(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the stored service responses as a stream; per query id, the current usable answer."""
    out_dir = out_dir or new_work_dir(spark, "lookup_stream")
    # As a pattern it may be a file or a folder of files; a stream takes a plain path for a folder.
    return SL.run_stream(spark, f"{sf_dir.rstrip('/')}/id_lookups.parque[t]", out_dir, f"{out_dir}/_checkpoint")


LOOKUP_STREAM_RESOLUTION_SQL = r"""
WITH v AS (
  SELECT query_id, source, fetched_at, lookup_id,
         CASE WHEN status <> 200 THEN NULL
              WHEN source = 1 THEN CASE WHEN json_valid(body)
                                        THEN json_extract_string(body, '$.PropertyTable.Properties[0].IsomericSMILES') END
              WHEN source = 2 THEN nullif(regexp_replace(body, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '')
         END AS smiles
  FROM id_lookups
),
n AS (SELECT query_id, count(*) AS n_responses FROM id_lookups GROUP BY query_id),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY source, fetched_at DESC, lookup_id DESC) AS r
    FROM v WHERE smiles IS NOT NULL AND length(smiles) > 0
  ) WHERE r = 1
)
SELECT b.query_id, b.smiles, b.source, b.fetched_at, n.n_responses FROM best b JOIN n USING (query_id)
"""
