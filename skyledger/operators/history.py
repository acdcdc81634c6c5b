"""Every version of each station-day, as years are fetched again and corrected.

A log keeps one reading per station, date and delivery instant; the versions with their
periods of validity follow from it. So deliveries can come in any order: a late one takes
its place in time, and one that is read again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.daily import validate_daily_rows
from skyledger.schema import MEASURES

DAY = ["station_name", "date"]


def _log(rows: DataFrame) -> DataFrame:
    """One reading per station-day and instant: that of the smallest ``place``."""
    first = F.min_by(F.struct("place", *MEASURES), "place")
    return rows.groupBy(*DAY, "instant").agg(first.alias("_first")).select(*DAY, "instant", "_first.*")


def archive_readings(records: DataFrame, entries: DataFrame) -> DataFrame:
    """The log of archive records, each valid from its entry's ``landed_at``."""
    instants = entries.select("entry_id", F.col("landed_at").cast("timestamp").alias("instant"))
    place = F.struct(F.lit(0).alias("source"), F.col("entry_id").alias("id"), F.col("record_index").cast("long").alias("line"))
    return _log(validate_daily_rows(records).join(instants, "entry_id").select(*DAY, "instant", place.alias("place"), *MEASURES))


def payload_readings(records: DataFrame, payloads: DataFrame) -> DataFrame:
    """The log of fetched lines (``payload_id, line_index, record``), each valid from its
    payload's ``fetched_at``. At one instant the archive comes first."""
    as_entries = records.select(
        F.col("payload_id").alias("entry_id"), F.col("line_index").alias("record_index"),
        F.transform_values("record", lambda _, text: text.cast("variant")).alias("rec"),
    )
    instants = payloads.groupBy(F.col("payload_id").alias("entry_id")).agg(F.min("fetched_at").cast("timestamp").alias("instant"))
    place = F.struct(F.lit(1).alias("source"), F.col("entry_id").alias("id"), F.col("record_index").cast("long").alias("line"))
    return _log(validate_daily_rows(as_entries).join(instants, "entry_id").select(*DAY, "instant", place.alias("place"), *MEASURES))


def merge_readings(log: DataFrame, new: DataFrame) -> DataFrame:
    """A log with further deliveries in it; readings it has already are not added again."""
    return _log(log.unionByName(new))


def reading_history(log: DataFrame) -> DataFrame:
    """One row per version of a station-day: ``version`` from 1, ``valid_from``, ``valid_to``
    (null for the present one) and the twelve measures. Successive deliveries with equal
    measures, nulls included, are one version. A station-day has as many rows in the log as it
    was delivered, which is all that a task holds of it."""
    in_time = Window.partitionBy(*DAY).orderBy("instant")
    values = F.struct(*MEASURES)
    changed = log.withColumn("_before", F.lag(values).over(in_time)).where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    return changed.select(
        *DAY, F.row_number().over(in_time).alias("version"), F.col("instant").alias("valid_from"),
        F.lead("instant").over(in_time).alias("valid_to"), *MEASURES,
    )


def known_at(history: DataFrame, instant: Column) -> DataFrame:
    """The daily readings as they were known at ``instant``."""
    return history.where((F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant)))
