"""Parquet tables: checked reads and counted, overwriting writes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, path: str, required=()) -> DataFrame:
    """Scan a Parquet table, failing when it lacks any required column."""
    df = spark.read.parquet(path)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks required columns: {missing}")
    return df


def write_table(
    df: DataFrame, path: str, partition_by=(), what: str = "table", options=None, fmt: str = "parquet"
) -> int:
    """Overwrite a table (Parquet by default) and return the number of rows written.

    The count is taken with ``observe`` during the write, so the data is read once.
    """
    obs = Observation(f"write_{what}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    rows = int(obs.get.get("rows", 0))
    log.info("wrote %d rows of %s to %s", rows, what, path)
    return rows
