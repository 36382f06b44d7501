"""Current structure answer per query, kept up to date from a stream of stored responses.

Responses arrive as Parquet files in a folder.  A streaming aggregation keeps,
per ``query_id``, the number of responses and the winning usable answer
(source 1 before source 2, then latest ``fetched_at``, then highest
``lookup_id``).  Rows that arrive late, fetched before rows already seen,
still take part: there is no watermark, because every answer must count.
State is one small row per query id.  Each micro-batch rewrites the complete
result through ``foreachBatch``; the checkpoint folder records progress, so a
stopped job restarts where it left off and neither loses nor doubles rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliachem.operators import lookups as L

RESULT_COLUMNS = ["query_id", "smiles", "source", "fetched_at", "n_responses"]


def current_answer_aggregate(responses: DataFrame) -> DataFrame:
    """(query_id, n_responses, w) with ``w`` the winning usable answer or null.

    ``max_by`` skips rows whose ordering key is null, which is how unusable
    responses are counted but never chosen.
    """
    value = L.response_value(F.col("status"), F.col("source"), F.col("body"))
    usable = value.isNotNull() & (F.length(value) > 0)
    pref = F.when(usable, F.struct((-F.col("source")).alias("neg_source"), F.col("fetched_at"), F.col("lookup_id")))
    answer = F.struct(value.alias("smiles"), F.col("source"), F.col("fetched_at"))
    return responses.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.max_by(answer, pref).alias("w"),
    )


def finish(agg: DataFrame) -> DataFrame:
    """Keep query ids with a usable answer, flattened to the result columns."""
    return agg.where(F.col("w").isNotNull()).select(
        "query_id", "w.smiles", "w.source", "w.fetched_at", F.col("n_responses").cast("long")
    )


def run_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, bytes_per_batch: int = 1 << 30
) -> DataFrame:
    """Process every response file now in ``source``, a folder or a pattern, and return the current answers.

    Re-running with the same ``checkpoint_dir`` resumes after the last
    completed micro-batch and picks up only files not yet seen.  Each
    micro-batch writes all answers, so it takes many files at a time.
    """
    stream = spark.readStream.schema(spark.read.parquet(source).schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(source)
    result_root = f"{out_dir}/current_answers"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A fresh folder per batch and attempt: nothing written earlier is replaced.
        batch.write.mode("errorifexists").parquet(f"{result_root}/batch={batch_id:012d}-{uuid.uuid4().hex}")

    query = (
        current_answer_aggregate(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return finish(spark.read.parquet(latest_batch(spark, result_root)))


def latest_batch(spark: SparkSession, root: str) -> str:
    """Folder of the last completed micro-batch: in complete mode it holds every answer."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/batch=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(st.getPath().getParent().toString() for st in (fs.globStatus(pattern) or []))
    if not found:
        raise RuntimeError(f"the stream has written no batch under {root}")
    return found[-1]
