"""Streaming jobs over a folder of landed tables.

Each job treats the tables folder as its landing folder and picks its table's files
with a glob, so files landing later (more deliveries, more downloads) are processed by
the next run from the saved checkpoint. Outputs and checkpoints live in ``root``: pass the
same folder again to go on where the last run stopped. Without one, a run starts afresh in
a new folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.ingest import archive
from skyledger.session import run_folder
from skyledger.streaming import jobs as S


def archive_to_daily_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream_daily")
    return S.stream_archive_to_daily(
        spark, tables_dir, f"{root}/daily", f"{root}/checkpoint", glob="station_archive*.parquet"
    )


def monthly_rollup_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream_monthly")
    return S.stream_monthly_rollup(spark, tables_dir, root, f"{root}/checkpoint", glob="daily_obs*.parquet")


def payload_merge_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream_payloads")
    return S.stream_payload_merge(
        spark, tables_dir, archive(spark, tables_dir), root, f"{root}/checkpoint", glob="csv_payloads*.parquet"
    )


def quality_counters_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_folder(spark, "stream_quality")
    return S.stream_station_quality_counters(
        spark, tables_dir, root, f"{root}/checkpoint", glob="daily_obs*.parquet"
    )
