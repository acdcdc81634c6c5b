"""Jobs over fetched CSV payloads and the download form's year options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.ingest import archive
from skyledger.session import run_folder, table_path
from skyledger.sources import payloads as P
from skyledger.sources.tables import read_table

PAYLOAD_COLUMNS = ["payload_id", "station", "year", "month", "fetched_at", "href"]


def payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "csv_payloads"), required=PAYLOAD_COLUMNS)


def decoded_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.decode_payloads(payloads(spark, tables_dir)).select(
        "payload_id", "station", "year", "month", "line_index", "fields"
    )


def payload_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.combine_payload_batches(P.decode_payloads(payloads(spark, tables_dir))).select(
        "payload_id", "line_index", "record"
    )


def pending_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    options = read_table(spark, table_path(tables_dir, "year_options"), required=["station", "year_text", "enabled"])
    return P.pending_fetch_years(options, archive(spark, tables_dir))


def merged_archive_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write new year entries into a fresh archive folder and return them."""
    return P.merge_payloads_into_archive(
        spark, payloads(spark, tables_dir), archive(spark, tables_dir), run_folder(spark, "archive_additions")
    )
