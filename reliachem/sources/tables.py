"""Project tables stored as one Parquet file each under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column that separates identifier columns from descriptor features in the
# descriptor table: every column after it is a numeric descriptor.
LABEL_COLUMN = "bcf_class"

# The three bioconcentration classes, in the order probability arrays use.
CLASS_LABELS = [1, 2, 3]

# The nine fixed registry features, in the order models receive them.
FIXED_FEATURES = [
    "nhm",
    "pipc09",
    "pcd",
    "x2av",
    "mlogp",
    "on1v",
    "n_072",
    "b02_c_n",
    "f04_c_o",
]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Parquet scans push filters and prune columns by themselves."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def descriptor_features(df: DataFrame, label_col: str = LABEL_COLUMN) -> list[str]:
    """Descriptor feature names: the columns after the label, in table order."""
    cols = df.columns
    if label_col not in cols:
        raise ValueError(f"table has no label column {label_col!r}")
    return cols[cols.index(label_col) + 1 :]
