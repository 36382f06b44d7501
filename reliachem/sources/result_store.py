"""Result store: typed Parquet tables, CSV exports and partitioned run stores.

Writing a result and reading it back is also how long jobs cut their lineage:
the reloaded DataFrame starts from files in the shared work folder, so a lost
executor never forces the whole upstream plan to be recomputed.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return it read back.

    Writing never replaces existing files: a path that already exists is an
    error, so no job can remove data it did not make.  Tasks hold whole row
    groups in memory; ``group_rows`` bounds them where single rows are large.
    """
    writer = df.write.mode("errorifexists")
    if group_rows is not None:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header row and no index column."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema=None, infer: bool = False) -> DataFrame:
    """Read CSV written with a header; pass a schema for exact types."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write a new store partitioned by run keys; one folder per key value.

    Readers that filter on the keys then open only the matching folders.
    The store must not exist yet: nothing is ever replaced.
    """
    df.write.mode("errorifexists").partitionBy(*partition_cols).parquet(path)


def write_runs(df: DataFrame, path: str, run_col: str, partition_cols: Sequence[str] = ()) -> None:
    """Add runs to a store, replacing those it already has; other runs stay as they are.

    Each call writes a version of its own, and readers take every run from the newest
    complete version that holds it.  So nothing is deleted, and a write that fails
    leaves the store as it was.
    """
    df.write.mode("errorifexists").partitionBy(run_col, *partition_cols).parquet(f"{path}/version={time.time_ns()}")


def read_runs(spark: SparkSession, path: str, run_col: str, like: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The newest rows of every run in a store, with the column types of ``like``."""
    complete = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    found = complete.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(complete)
    rows = spark.read.option("basePath", path).parquet(*[f.getPath().getParent().toString() for f in found])
    newest = rows.groupBy(F.col(run_col).alias("newest_run")).agg(F.max("version").alias("newest_version"))
    rows = rows.join(newest, rows[run_col].eqNullSafe(newest.newest_run) & (rows.version == newest.newest_version), "left_semi")
    types = dict(like.dtypes)
    return rows.select(*[rows[c].cast(types[c]).alias(c) for c in columns or like.columns])
