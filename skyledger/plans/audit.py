"""Quality audit of the raw archive records, on the leniently typed audit view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import daily as D
from skyledger.operators import quality as Q
from skyledger.plans.ingest import records
from skyledger.schema import MEASURES
from skyledger.session import checkpoint_root

AUDIT_COLUMNS = ["date", "year", "month", "day", "station_name", *MEASURES]
RULES = ["date", "station_name", "year", *MEASURES]


def _view(spark, tables_dir):
    return D.audit_view(records(spark, tables_dir))


def missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.missing_value_rates(_view(spark, tables_dir), AUDIT_COLUMNS)


def range_report(spark, tables_dir):
    return Q.range_violation_report(_view(spark, tables_dir))


def duplicate_count(spark, tables_dir):
    return Q.duplicate_observation_count(_view(spark, tables_dir))


def gap_summary(spark, tables_dir):
    return Q.date_gap_summary(_view(spark, tables_dir))


def rule_rates(spark, tables_dir):
    return Q.rule_violation_rates(D.record_reasons(records(spark, tables_dir)), RULES)


def audit_report(spark, tables_dir):
    """The whole raw-record audit as one long table ``(report, station_name, item,
    value)``: missing-value rates, range extremes and violations, duplicates and date
    gaps per station. The audit view is checkpointed once to the shared checkpoint
    folder, so the archive is parsed once and the four reports read the typed view."""
    checkpoint_root(spark)
    view = _view(spark, tables_dir).checkpoint()
    missing = Q.missing_value_rates(view, AUDIT_COLUMNS).select(
        F.lit("missing_pct").alias("report"), F.lit(None).cast("string").alias("station_name"),
        F.col("column_name").alias("item"), F.col("missing_pct").alias("value"),
    )
    ranges = Q.range_violation_report(view).select(
        F.lit("range").alias("report"), F.lit(None).cast("string").alias("station_name"),
        F.col("column_name").alias("item"),
        F.inline(F.array(
            F.struct(F.lit("min_value").alias("stat"), F.col("min_value").alias("value")),
            F.struct(F.lit("max_value").alias("stat"), F.col("max_value").alias("value")),
            F.struct(F.lit("violations").alias("stat"), F.col("violations").cast("double").alias("value")),
        )),
    ).select("report", "station_name", F.concat_ws(".", "item", "stat").alias("item"), "value")
    dups = Q.duplicate_observation_count(view).select(
        F.lit("duplicates").alias("report"), F.lit(None).cast("string").alias("station_name"),
        F.inline(F.array(
            F.struct(F.lit("n_rows").alias("item"), F.col("n_rows").cast("double").alias("value")),
            F.struct(F.lit("duplicate_rows").alias("item"), F.col("duplicate_rows").cast("double").alias("value")),
        )),
    )
    gaps = Q.date_gap_summary(view).select(
        F.lit("date_gaps").alias("report"), "station_name",
        F.inline(F.array(
            F.struct(F.lit("max_gap_days").alias("item"), F.col("max_gap_days").cast("double").alias("value")),
            F.struct(F.lit("gap_events").alias("item"), F.col("gap_events").cast("double").alias("value")),
            F.struct(F.lit("missing_total_days").alias("item"), F.col("missing_total_days").cast("double").alias("value")),
        )),
    )
    return missing.unionByName(ranges).unionByName(dups).unionByName(gaps)
