"""Data-quality reports over raw records and the daily table.

Each report is a single global or grouped aggregation. Gap and span reports first
reduce the data to distinct (station, date) pairs with a map-side aggregate, so a
station's window sees at most one row per calendar day, however many copies arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schema import AUDIT_RANGE_COLUMNS, DAILY_KEY, MEASURE_BOUNDS, MEASURES


def _unpivot_struct(pairs: list[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(n).alias(name_col), c.alias(value_col)) for n, c in pairs]))


def missing_value_rates(view: DataFrame, columns: list[str]) -> DataFrame:
    """Percentage of null values of every listed column, over all rows."""
    total = F.count(F.lit(1))
    agg = view.agg(*[(F.lit(100.0) * F.count_if(F.col(c).isNull()) / total).alias(c) for c in columns])
    return agg.select(_unpivot_struct([(c, F.col(c)) for c in columns], "column_name", "missing_pct"))


def range_violation_report(view: DataFrame, columns=AUDIT_RANGE_COLUMNS, bounds=MEASURE_BOUNDS) -> DataFrame:
    """Observed extremes and the count of non-null values strictly outside the bounds."""
    aggs = []
    for c in columns:
        lo, hi = bounds[c]
        aggs += [
            F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
            F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(f"{c}__bad"),
        ]
    row = view.agg(*aggs)
    return row.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__max").alias("max_value"),
                F.col(f"{c}__bad").cast("bigint").alias("violations"),
            )
            for c in columns
        ]))
    )


def duplicate_observation_count(view: DataFrame, keys=DAILY_KEY) -> DataFrame:
    """Rows beyond the first per key, nulls equal to nulls.

    Distinct keys are counted by a grouped aggregation (``count(DISTINCT struct)`` would
    do the same on one reducer), then summed: two exchanges of pre-aggregated rows.
    """
    per_key = view.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def _distinct_days(df: DataFrame) -> DataFrame:
    return df.where(F.col("station_name").isNotNull() & F.col("date").isNotNull()).select(*DAILY_KEY).distinct()


def _steps(days: DataFrame) -> DataFrame:
    w = Window.partitionBy("station_name").orderBy("date")
    return days.withColumn("_step", F.datediff(F.col("date"), F.lag("date").over(w)).cast("bigint"))


def date_gap_summary(view: DataFrame) -> DataFrame:
    """Per station: largest step between successive distinct dates, number of steps
    above one day, and the days those steps miss."""
    return _steps(_distinct_days(view)).groupBy("station_name").agg(
        F.max("_step").alias("max_gap_days"),
        F.count_if(F.col("_step") > 1).cast("bigint").alias("gap_events"),
        F.coalesce(F.sum(F.when(F.col("_step") > 1, F.col("_step") - 1)), F.lit(0)).cast("bigint").alias("missing_total_days"),
    )


def calendar_coverage(daily: DataFrame) -> DataFrame:
    """Per station: first and last date, distinct days, span, missing days and the
    longest run of missing days."""
    return (
        _steps(_distinct_days(daily))
        .groupBy("station_name")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("distinct_days"),
            F.coalesce(F.max(F.col("_step") - 1), F.lit(0)).alias("longest_missing_run"),
        )
        .withColumn("span_days", (F.datediff("last_date", "first_date") + 1).cast("bigint"))
        .withColumn("missing_days", F.col("span_days") - F.col("distinct_days"))
        .select(
            "station_name", "first_date", "last_date", "distinct_days", "span_days", "missing_days",
            F.col("longest_missing_run").cast("bigint").alias("longest_missing_run"),
        )
    )


def missingness_by_station_year(daily: DataFrame, measures=MEASURES) -> DataFrame:
    """Per station, year and measure: rows, missing readings and their percentage."""
    grouped = daily.groupBy("station_name", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(m).isNull()).alias(f"{m}__missing") for m in measures],
    )
    return grouped.select(
        "station_name", "year", "n_rows",
        _unpivot_struct([(m, F.col(f"{m}__missing")) for m in measures], "measure", "n_missing"),
    ).select(
        "station_name", "year", "measure", "n_rows",
        F.col("n_missing").cast("bigint").alias("n_missing"),
        (F.lit(100.0) * F.col("n_missing") / F.col("n_rows")).alias("missing_pct"),
    )


def rule_violation_rates(reasons: DataFrame, rules: list[str]) -> DataFrame:
    """Records breaking each rule and the share breaking any, from every record's list
    of broken rules (column ``reasons``, empty when the record passes).

    One global aggregation: a conditional count per rule, partial per task.
    """
    counts = reasons.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.array_contains("reasons", F.lit(r))).alias(f"_r{i}") for i, r in enumerate(rules)],
        F.count_if(F.size("reasons") > 0).alias("_any"),
    )
    names = [(r, F.col(f"_r{i}")) for i, r in enumerate(rules)] + [("any", F.col("_any"))]
    return counts.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(r).alias("rule"),
                c.cast("bigint").alias("n_records"),
                F.try_divide(F.lit(100.0) * c, F.col("_n")).alias("pct_records"),
            )
            for r, c in names
        ]))
    )


def station_quality_scorecard(daily: DataFrame, measures=MEASURES) -> DataFrame:
    """One quality line per station: size, repeats, conflicting days, span, holes, empty
    rows and the share of missing measure cells.

    Rows are first reduced per station-day (map-side), then per station.
    """
    nulls = sum((F.col(m).isNull().cast("int") for m in measures), F.lit(0))
    per_day = daily.groupBy(*DAILY_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.struct(*measures)).alias("_versions"),
        F.count_if(nulls == len(measures)).alias("_empty"),
        F.sum(nulls).alias("_null_cells"),
    )
    per_station = per_day.groupBy("station_name").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count("date").alias("distinct_days"),
        F.count_if(F.col("_versions") > 1).cast("bigint").alias("conflicting_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("_empty").cast("bigint").alias("empty_rows"),
        F.sum("_null_cells").cast("bigint").alias("_null_cells"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return per_station.select(
        "station_name", "n_rows", "distinct_days",
        (F.col("n_rows") - F.col("distinct_days")).alias("duplicate_rows"),
        "conflicting_days", "first_date", "last_date",
        (span - F.col("distinct_days")).cast("bigint").alias("missing_days"),
        "empty_rows",
        (F.lit(100.0) * F.col("_null_cells") / (F.lit(len(measures)) * F.col("n_rows"))).alias("null_cell_pct"),
    )
