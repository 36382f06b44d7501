"""End-to-end jobs over the project tables.

Every public job takes ``(spark, base_dir)``: ``base_dir`` is the folder that
holds the tables as ``<name>.parquet``.  Jobs return DataFrames and leave the
action to the caller; jobs whose output must be kept also write it under a
fresh folder of the session's checkpoint root (or an ``out_dir`` argument).
"""
