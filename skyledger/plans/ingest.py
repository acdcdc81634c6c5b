"""Jobs over the raw station archive: flattening, typing, validation, daily table.

Every function takes a session and the folder holding the input tables and returns
a DataFrame; the ones that materialise tables write under the session's checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import daily as D
from skyledger.operators.anomalies import AnomalyConfig
from skyledger.operators.monthly import nest_monthly
from skyledger.plans.jobs import anomaly_job, daily_job, monthly_job
from skyledger.schema import MEASURE_BOUNDS
from skyledger.session import run_folder, table_path
from skyledger.sources.archive import ARCHIVE_COLUMNS, archive_records, flatten_archive
from skyledger.sources.station_files import read_archive_files
from skyledger.sources.tables import read_table


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "station_archive"), required=ARCHIVE_COLUMNS)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_records(archive(spark, tables_dir))


def flattened_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw record with its entry, list position, station text and JSON."""
    return flatten_archive(archive(spark, tables_dir))


def renamed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.rename_raw_fields(records(spark, tables_dir))


def coerced_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.coerce_measures(records(spark, tables_dir))


def coerced_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.coerce_integer_fields(records(spark, tables_dir))


def observation_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.derive_observation_date(records(spark, tables_dir))


def station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.clean_station_names(records(spark, tables_dir))


def validated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.validate_daily_rows(records(spark, tables_dir))


def audit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.audit_view(records(spark, tables_dir))


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.rejected_raw_rows(records(spark, tables_dir))


def deduplicated_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dedupe_daily(D.validate_daily_rows(records(spark, tables_dir)))


def duplicate_conflict_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.duplicate_conflicts(D.build_daily(records(spark, tables_dir)))


def daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, write, check and read back the daily table from the archive."""
    return daily_job(spark, archive(spark, tables_dir), run_folder(spark, "daily"))


def daily_table_from_files(spark: SparkSession, raw_dir: str, glob: str = "*.json") -> DataFrame:
    """Build, write, check and read back the daily table from station JSON files."""
    return daily_job(spark, read_archive_files(spark, raw_dir, glob), run_folder(spark, "daily"))


def daily_table_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily table plus a quarantine table of rejected records with their reasons."""
    return daily_job(spark, archive(spark, tables_dir), run_folder(spark, "daily"), with_quarantine=True)


def pressure_bound_review(spark: SparkSession, tables_dir: str, lowest: float = 750.0) -> DataFrame:
    """Per station, the rows and days that a lower pressure bound would bring back: high
    stations often measure less than the present bound allows."""
    gain = D.relaxed_bound_gain(records(spark, tables_dir), "pressure_mean", (lowest, MEASURE_BOUNDS["pressure_mean"][1]))
    return gain.withColumnRenamed("lowest", "lowest_pressure")


def archive_monthly_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily build then monthly build; returns the monthly table with one struct per measure."""
    daily = daily_table(spark, tables_dir)
    return nest_monthly(monthly_job(spark, daily, run_folder(spark, "monthly")))


def archive_anomaly_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, monthly and anomaly builds in sequence from the raw archive."""
    daily = daily_table(spark, tables_dir)
    monthly = monthly_job(spark, daily, run_folder(spark, "monthly"))
    return anomaly_job(spark, monthly, run_folder(spark, "anomalies"), AnomalyConfig())
