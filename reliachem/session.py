"""Session and work-folder helpers.

Jobs that must cut lineage or persist intermediate tables write them under the
folder that the cluster names in ``spark.checkpoint.dir``.  The setting is read
from the session; :func:`ensure_checkpoint_dir` only fills it in when it is unset
(local runs and tests), using a folder the caller passes in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "reliachem",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution is on so that joins against small lookup tables become
    broadcasts only after Spark has measured their size, and skewed shuffle
    partitions are split at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh temporary folder; on a cluster the setting must
    name storage every executor reaches.  The package is shipped to the
    Python workers the first time a folder is known.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        import tempfile

        root = tempfile.mkdtemp(prefix="reliachem-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    root = root.rstrip("/")
    _ship(spark)
    return root


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/reliachem/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files`` would."""
    checkpoint_root(spark)


def _ship(spark: SparkSession) -> None:
    """Zip the package and hand it to the session, once.

    Spark serves the file to every executor itself, so it needs no shared folder.
    Where the package is installed on the executors this is harmless.
    """
    import os
    import tempfile
    import zipfile

    if spark.conf.get("spark.reliachem.shipped", None) == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    local = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="reliachem-")), "reliachem-package.zip")
    with zipfile.ZipFile(local, "w") as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(base, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(local)
    spark.conf.set("spark.reliachem.shipped", "true")
