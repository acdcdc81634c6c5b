"""Structured Streaming jobs: continuous daily ingestion, monthly rollup with late
rows, payload merging and per-station quality counters.

Every job reads a folder as a file stream and handles each micro-batch in
``foreachBatch``. Exactly-once comes from two things: the stream's checkpoint replays
an unfinished batch with the same id and the same files, and every write of a batch
goes to partitions named by that batch id (or recomputes whole partitions), so a
replay overwrites instead of appending twice. Jobs run with an ``availableNow``
trigger by default: they process what has landed, stop, and resume from the
checkpoint on the next start.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators.daily import build_daily
from skyledger.operators.monthly import build_monthly, nest_monthly
from skyledger.schema import DAILY_COLUMNS, DAILY_SCHEMA, KEYS, MEASURES, monthly_flat_columns
from skyledger.sources.archive import archive_records
from skyledger.sources.payloads import new_archive_entries, station_slug

log = logging.getLogger(__name__)

ARCHIVE_STREAM_SCHEMA = "entry_id bigint, source_file string, entry_key string, entry_json string, landed_at timestamp"
PAYLOAD_STREAM_SCHEMA = "payload_id bigint, station string, year bigint, month bigint, fetched_at timestamp, href string"
BATCH_COLUMN = "_batch"
STORED_DAILY_SCHEMA = T.StructType(DAILY_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])


def _landing(source_dir: str, glob: str | None) -> str:
    """The path a stream watches. The pattern is part of it, so that it matches a table
    stored as one file as well as a folder of part files."""
    return f"{source_dir.rstrip('/')}/{glob}" if glob else source_dir


def _run(
    spark: SparkSession,
    source_dir: str,
    schema,
    checkpoint_dir: str,
    handle: Callable[[DataFrame, int], None],
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(_landing(source_dir, glob)).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Write one batch's rows under its own batch partition (replays overwrite it)."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(path)
    )


def stream_archive_to_daily(
    spark: SparkSession,
    source_dir: str,
    daily_dir: str,
    checkpoint_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest landed archive entries and append their validated daily rows.

    Returns the daily table after the stream has caught up (repeats kept).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(build_daily(archive_records(batch)), daily_dir, batch_id, partition_by=("year",))

    _run(spark, source_dir, ARCHIVE_STREAM_SCHEMA, checkpoint_dir, handle, glob, max_files_per_trigger)
    return read_daily_store(spark, daily_dir)


def read_daily_store(spark: SparkSession, daily_dir: str) -> DataFrame:
    """The daily rows of a batch-partitioned store, in the daily table's columns."""
    try:
        df = spark.read.schema(STORED_DAILY_SCHEMA).parquet(daily_dir)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], DAILY_SCHEMA)
    return df.select(*DAILY_COLUMNS)


class MonthlyStore:
    """The monthly table kept current from batches of daily rows.

    Received rows are kept in a store partitioned by ``(year, batch)``. After a batch,
    every station-month it touches is recomputed from all rows received for it and stored
    under the batch's id; the table holds the newest version of each station-month, so
    other months stay as they were. Rows for any past month may arrive at any time, and a
    replayed batch overwrites its own partitions, so the table always equals the monthly
    build over every row received so far. Batch ids must rise. Only the touched years, a
    set bounded by the calendar, are collected, to read no other year's rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows_dir = f"{root}/received_daily"
        self.monthly_dir = f"{root}/monthly"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*DAILY_COLUMNS)
        _write_batch(rows.hint("rebalance", "year"), self.rows_dir, batch_id, partition_by=("year",))
        years = [r["year"] for r in rows.select("year").distinct().collect()]
        if not years:
            return
        received = self.spark.read.schema(STORED_DAILY_SCHEMA).parquet(self.rows_dir).where(F.col("year").isin(years))
        touched = received.where(F.col(BATCH_COLUMN) == batch_id).select(*[F.col(k).alias(f"_{k}") for k in KEYS]).distinct()
        same_month = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS]
        recomputed = build_monthly(received.join(touched, same_month, "left_semi").select(*DAILY_COLUMNS))
        _write_batch(recomputed, self.monthly_dir, batch_id)
        log.info("batch %d: recomputed its months of %d years", batch_id, len(years))

    def table(self) -> DataFrame:
        """The flat monthly table, in its column order and types."""
        try:
            versions = self.spark.read.parquet(self.monthly_dir)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return build_monthly(self.spark.createDataFrame([], DAILY_SCHEMA))
        figures = [c for c in monthly_flat_columns() if c not in KEYS]
        newest = versions.groupBy(*KEYS).agg(F.max_by(F.struct(*figures), F.col(BATCH_COLUMN)).alias("_newest"))
        return newest.select(*KEYS, "_newest.*").select(*monthly_flat_columns())


def stream_monthly_rollup(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the monthly table while daily rows stream in; no cut-off for late rows.

    Returns the monthly table with one struct per measure.
    """
    store = MonthlyStore(spark, root)
    _run(spark, source_dir, DAILY_SCHEMA, checkpoint_dir, store.apply, glob, max_files_per_trigger)
    return nest_monthly(store.table())


def stream_payload_merge(
    spark: SparkSession,
    source_dir: str,
    archive: DataFrame,
    root: str,
    checkpoint_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge fetched payloads into the archive as they arrive.

    Received payload rows are kept per year and batch; after each batch, the entries of
    every file and year it touches are rebuilt from all payloads received for it (only the
    touched years' partitions are read; the year list is bounded by the calendar) and
    replace that entry partition in the additions folder. Years the archive held before the
    stream are never written, so stored years stay unchanged; a payload row that arrives
    twice counts once. Returns ``station, year, source_file, n_records`` of the entries
    added so far.
    """
    received_dir = f"{root}/received_payloads"
    additions_dir = f"{root}/archive_additions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, received_dir, batch_id, partition_by=("year",))
        slug = station_slug(F.col("station")).alias("slug")
        touched = batch.select(slug, "year").distinct()
        years = [r["year"] for r in touched.select("year").distinct().collect()]
        received = spark.read.schema(PAYLOAD_STREAM_SCHEMA + ", _batch bigint").parquet(received_dir)
        relevant = received.where(F.col("year").isin(years)).withColumn("slug", slug)
        relevant = relevant.join(touched, ["slug", "year"], "left_semi").drop("slug")
        entries = new_archive_entries(relevant, archive)
        (
            entries.select("slug", "entry_key", "station", "year", "source_file", "entry_json", "n_records", "landed_at")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slug", "entry_key")
            .parquet(additions_dir)
        )

    _run(spark, source_dir, PAYLOAD_STREAM_SCHEMA, checkpoint_dir, handle, glob, max_files_per_trigger)
    try:
        added = spark.read.parquet(additions_dir)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "station string, year bigint, source_file string, n_records bigint")
    return added.select("station", F.col("year").cast("bigint").alias("year"), "source_file", "n_records")


def stream_station_quality_counters(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-station quality counters kept current while daily rows stream in.

    The stream keeps per station-day counters (rows, empty rows, null cells) in Spark's
    state store and emits, in update mode, only the station-days a trigger changed; they
    are appended to a log under their batch id (a replayed batch overwrites its own
    part), so a restart resumes from the saved state and never counts a row twice.
    Readers take the latest version of each station-day (``read_quality_counters``).
    """
    log_dir = f"{root}/day_counters"
    nulls = sum((F.col(m).isNull().cast("int") for m in MEASURES), F.lit(0))
    reader = spark.readStream.schema(DAILY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    per_day = (
        reader.parquet(_landing(source_dir, glob))
        .groupBy("station_name", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(nulls == len(MEASURES)).alias("empty"),
            F.sum(nulls).alias("null_cells"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, log_dir, batch_id)

    (
        per_day.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_quality_counters(spark, log_dir)


def read_quality_counters(spark: SparkSession, log_dir: str) -> DataFrame:
    """Station counters from the log of station-day counter versions: the latest version
    of each station-day, summed per station."""
    versions = spark.read.schema(
        "station_name string, date date, rows bigint, empty bigint, null_cells bigint, _batch bigint"
    ).parquet(log_dir)
    days = versions.groupBy("station_name", "date").agg(
        F.max_by(F.struct("rows", "empty", "null_cells"), F.col(BATCH_COLUMN)).alias("c")
    )
    return days.groupBy("station_name").agg(
        F.sum("c.rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_days"),
        (F.sum("c.rows") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.sum("c.empty").cast("bigint").alias("empty_rows"),
        (F.lit(100.0) * F.sum("c.null_cells") / (F.lit(len(MEASURES)) * F.sum("c.rows"))).alias("null_cell_pct"),
    )


def refresh_monthly(spark: SparkSession, batches: list[DataFrame], root: str) -> DataFrame:
    """Apply daily batches in order to a monthly store and return the nested table.

    Batch ids are positions in the list, so re-running the same list after a stop
    rewrites the same partitions and counts no batch twice.
    """
    store = MonthlyStore(spark, root)
    for i, batch in enumerate(batches):
        store.apply(batch, i)
    return nest_monthly(store.table())
