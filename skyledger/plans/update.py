"""The monthly update: fetched years enter the archive, every table is built again, and a
report says what that changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.history import archive_readings, merge_readings, payload_readings, reading_history
from skyledger.plans.downloads import payload_records, payloads
from skyledger.plans.ingest import archive
from skyledger.plans.jobs import anomaly_job, daily_job, monthly_job
from skyledger.schema import KEYS
from skyledger.session import run_folder
from skyledger.sources.archive import ARCHIVE_COLUMNS, archive_records
from skyledger.sources.payloads import merge_payloads_into_archive
from skyledger.sources.tables import write_table


def last_entry(stored: DataFrame) -> int:
    """The greatest ``entry_id``, -1 without entries."""
    return stored.agg(F.coalesce(F.max("entry_id"), F.lit(-1))).first()[0]


def updated_archive(spark: SparkSession, stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """The archive with the years that only ``fetched`` payloads have. Additions are written
    once and follow the stored entries, which stay as they are."""
    folder = run_folder(spark, "archive_additions")
    merge_payloads_into_archive(spark, fetched, stored, folder)
    last = last_entry(stored)
    types = {f.name: f.dataType for f in stored.schema}
    columns = "slug string, entry_key string, source_file string, entry_json string, landed_at timestamp"
    new = spark.read.schema(columns).parquet(folder).withColumn("entry_id", F.monotonically_increasing_id() + (last + 1))
    return stored.select(*ARCHIVE_COLUMNS).unionByName(new.select(*[F.col(c).cast(types[c]) for c in ARCHIVE_COLUMNS]))


def build_tables(
    spark: SparkSession, entries: DataFrame, folder: str, built: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Overwrites the daily, monthly and anomaly tables in ``folder`` and returns them.
    ``built`` holds the daily rows of entries that were typed before."""
    daily = daily_job(spark, entries, f"{folder}/daily", built=built)
    monthly = monthly_job(spark, daily, f"{folder}/monthly")
    return daily, monthly, anomaly_job(spark, monthly, f"{folder}/anomalies")


def month_changes(before: Sequence[DataFrame], after: Sequence[DataFrame]) -> DataFrame:
    """Every month of the later monthly table with its days, score and flag before and after.
    Each side is a monthly and an anomaly table."""
    def side(tables: Sequence[DataFrame], when: str) -> DataFrame:
        monthly, anomalies = tables
        scores = anomalies.select(
            *KEYS, F.col("anomaly_score").alias(f"score_{when}"), F.col("is_anomaly").alias(f"flagged_{when}")
        )
        return monthly.select(*KEYS, F.col("n_days_rows").alias(f"n_days_{when}")).join(scores, KEYS, "left")

    return side(after, "after").join(side(before, "before"), KEYS, "left").select(
        *KEYS,
        F.coalesce("n_days_before", F.lit(0)).cast("bigint").alias("n_days_before"), "n_days_after",
        "score_before", "score_after",
        *[F.coalesce(f"flagged_{when}", F.lit(False)).alias(f"flagged_{when}") for when in ("before", "after")],
    )


def monthly_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge fetched years, rebuild all tables and report the change of every month. Stored
    entries stay as they are, so they are typed once and only added ones afterwards."""
    stored = archive(spark, tables_dir)
    daily, *before = build_tables(spark, stored, run_folder(spark, "tables_before"))
    merged = updated_archive(spark, stored, payloads(spark, tables_dir))
    added = merged.where(F.col("entry_id") > last_entry(stored))
    _, *after = build_tables(spark, added, run_folder(spark, "tables"), built=daily)
    return month_changes(before, after)


def versioned_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and returns every version of each station-day, from the archive and all
    downloads, with its period of validity."""
    entries, path = archive(spark, tables_dir), run_folder(spark, "reading_history")
    log = merge_readings(
        archive_readings(archive_records(entries), entries), payload_readings(payload_records(spark, tables_dir), payloads(spark, tables_dir))
    )
    history = reading_history(log)
    write_table(history, path, what="reading history")
    return spark.read.schema(history.schema).parquet(path)
