"""Session helpers: where jobs keep intermediate and output tables.

Jobs write their tables (and streaming checkpoints) under the shared folder the
cluster names in ``spark.checkpoint.dir``. The setting is read from the session; it is
never replaced when present, because a machine-local folder does not survive the loss
of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


_fallback_factory = None


def set_checkpoint_fallback(factory) -> None:
    """Register a function returning a folder to use when the session names no
    checkpoint folder. It is used with a local master only; clusters must set
    ``spark.checkpoint.dir`` instead."""
    global _fallback_factory
    _fallback_factory = factory


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from the session settings.

    Also makes sure ``DataFrame.checkpoint()`` writes there."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    local = spark.sparkContext.master == "local" or spark.sparkContext.master.startswith("local[")
    if not root and local and _fallback_factory is not None:
        root = ensure_checkpoint_dir(spark, _fallback_factory())
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is configured
    (local runs and tests)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # spark.checkpoint.dir is a core setting and cannot change at run time; the
        # context's checkpoint folder is what checkpoint() and checkpoint_root() read.
        spark.sparkContext.setCheckpointDir(fallback)
        root = spark.sparkContext.getCheckpointDir() or fallback
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
