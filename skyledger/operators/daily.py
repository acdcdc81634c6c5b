"""From raw archive records to the validated daily observation table.

Every step is a projection or a filter over the flattened records, so the whole
build is one map-only stage: no shuffle until a later job groups the rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.casting import calendar_date, typed_values, whole_number
from skyledger.schema import (
    DAILY_COLUMNS,
    DAILY_KEY,
    FLOAT_MEASURES,
    INTEGER_MEASURES,
    MEASURE_BOUNDS,
    MEASURES,
    MIN_YEAR,
    RAW_DAY_KEY,
    RAW_FIELD_NAMES,
    RAW_MEASURE_KEYS,
    RAW_MONTH_KEY,
    RAW_STATION_KEY,
    RAW_YEAR_KEY,
)
from skyledger.sources.archive import archive_records, record_json

RECORD_ID = ["entry_id", "record_index"]


@dataclass(frozen=True)
class DailyRules:
    """Inclusive bounds of the daily schema; a null value passes every bound."""

    bounds: dict = field(default_factory=lambda: dict(MEASURE_BOUNDS))
    min_year: int = MIN_YEAR


def rename_raw_fields(records: DataFrame) -> DataFrame:
    """The 16 known raw keys under canonical names, each value as text; other keys dropped."""
    specs = [(name, raw, "text") for raw, name in RAW_FIELD_NAMES.items()]
    return typed_values(records, specs, keep=RECORD_ID)


def coerce_measures(records: DataFrame) -> DataFrame:
    """The eleven float measures as doubles; unusable values become null, nothing is dropped."""
    specs = [(m, RAW_MEASURE_KEYS[m], "double") for m in FLOAT_MEASURES]
    return typed_values(records, specs, keep=RECORD_ID)


_DATE_PART_SPECS = [
    ("year", RAW_YEAR_KEY, "long"),
    ("month", RAW_MONTH_KEY, "long"),
    ("day", RAW_DAY_KEY, "long"),
]


def coerce_integer_fields(records: DataFrame) -> DataFrame:
    """Year, month, day and wind direction as integers: numbers truncate, strings must be
    integer literals."""
    specs = _DATE_PART_SPECS + [("wind_direction_max", RAW_MEASURE_KEYS["wind_direction_max"], "long")]
    return typed_values(records, specs, keep=RECORD_ID)


def derive_observation_date(records: DataFrame) -> DataFrame:
    """Records whose year, month and day form a real date, with that date."""
    parts = typed_values(records, _DATE_PART_SPECS, keep=RECORD_ID)
    return parts.select(
        *RECORD_ID, calendar_date(F.col("year"), F.col("month"), F.col("day")).alias("date")
    ).where(F.col("date").isNotNull())


def clean_station_names(records: DataFrame) -> DataFrame:
    """Records whose station is a JSON string that is not blank, stripped of surrounding
    Unicode white space (case kept)."""
    names = typed_values(records, [("station_name", RAW_STATION_KEY, "string")], keep=RECORD_ID)
    return names.where(F.col("station_name").isNotNull())


def typed_records(records: DataFrame, keep: tuple = ()) -> DataFrame:
    """Every raw record typed as the daily table types it, before any rule is applied.

    Columns: ``entry_id, record_index``, the 17 daily columns (``date`` null when the
    parts do not form a date, ``station_name`` null when unusable), then ``keep``.
    """
    specs = _DATE_PART_SPECS + [("station_name", RAW_STATION_KEY, "string")] + [
        (m, RAW_MEASURE_KEYS[m], "long" if m in INTEGER_MEASURES else "double") for m in MEASURES
    ]
    typed = typed_values(records, specs, keep=[*RECORD_ID, *keep])
    dated = typed.withColumn("date", calendar_date(F.col("year"), F.col("month"), F.col("day")))
    return dated.select(
        *RECORD_ID,
        "date",
        F.year("date").cast("bigint").alias("year"),
        F.month("date").cast("bigint").alias("month"),
        F.dayofmonth("date").cast("bigint").alias("day"),
        *DAILY_COLUMNS[4:],
        *keep,
    )


def _out_of_bounds(c: Column, bounds: tuple) -> Column:
    lo, hi = bounds
    test = F.lit(False)
    if lo is not None:
        test = test | (c < F.lit(lo))
    if hi is not None:
        test = test | (c > F.lit(hi))
    return F.coalesce(test, F.lit(False))


def failed_rules(rules: DailyRules = DailyRules()) -> Column:
    """Names of every rule a typed record breaks, in rule order; empty when it passes."""
    checks = [
        ("date", F.col("date").isNull()),
        ("station_name", F.col("station_name").isNull()),
        ("year", F.coalesce(F.col("year") < rules.min_year, F.lit(False))),
    ] + [(m, _out_of_bounds(F.col(m), rules.bounds[m])) for m in MEASURES]
    return F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in checks]),
        lambda x: x.isNotNull(),
    )


def _passes(rules: DailyRules) -> Column:
    test = F.col("date").isNotNull() & F.col("station_name").isNotNull() & (F.col("year") >= rules.min_year)
    for m in MEASURES:
        test = test & ~_out_of_bounds(F.col(m), rules.bounds[m])
    return test


def validate_daily_rows(records: DataFrame, rules: DailyRules = DailyRules()) -> DataFrame:
    """Typed records passing every rule, with their archive position. One violation drops
    the whole record; null measures pass."""
    return typed_records(records).where(_passes(rules))


def build_daily(records: DataFrame, rules: DailyRules = DailyRules()) -> DataFrame:
    """The daily observation table: every passing record, repeats kept, in 17 columns."""
    return validate_daily_rows(records, rules).select(*DAILY_COLUMNS)


def relaxed_bound_gain(
    records: DataFrame, measure: str, bounds: tuple, rules: DailyRules = DailyRules()
) -> DataFrame:
    """Per station, what other ``bounds`` of one measure would add to the daily table:
    ``n_rows`` today and ``n_rows_relaxed``, ``n_days_regained`` (dates without a row today)
    and the measure's ``lowest`` reading. The bounds must include today's."""
    relaxed = DailyRules({**rules.bounds, measure: bounds}, rules.min_year)
    days = validate_daily_rows(records, relaxed).groupBy(*DAILY_KEY).agg(
        F.count_if(_passes(rules)).alias("today"), F.count(F.lit(1)).alias("relaxed"), F.min(measure).alias("lowest")
    )
    return days.groupBy("station_name").agg(
        F.sum("today").alias("n_rows"), F.sum("relaxed").alias("n_rows_relaxed"),
        F.count_if(F.col("today") == 0).alias("n_days_regained"), F.min("lowest").alias("lowest"),
    )


def record_reasons(records: DataFrame, rules: DailyRules = DailyRules()) -> DataFrame:
    """Every record with the list of rules it breaks (empty when it passes)."""
    return typed_records(records).select(*RECORD_ID, failed_rules(rules).alias("reasons"))


def rejected_raw_rows(records: DataFrame, rules: DailyRules = DailyRules()) -> DataFrame:
    """Records the daily build drops, with every rule each one breaks."""
    return record_reasons(records, rules).where(F.size("reasons") > 0)


def quarantine(records: DataFrame, rules: DailyRules = DailyRules()) -> DataFrame:
    """Rejected records with their reasons, source file and JSON text, for later review."""
    with_raw = records.withColumn("record", record_json(F.col("element"), F.col("rec")))
    return (
        typed_records(with_raw, keep=("source_file", "record"))
        .select(*RECORD_ID, failed_rules(rules).alias("reasons"), "source_file", "record")
        .where(F.size("reasons") > 0)
    )


def audit_view(records: DataFrame) -> DataFrame:
    """Every record typed leniently for auditing: nothing dropped, nothing truncated.

    Date parts and all 12 measures are doubles; ``date`` exists only when the parts are
    whole numbers forming a real date. The station keeps numbers as text.
    """
    specs = [(name, key, "double") for name, key, _ in _DATE_PART_SPECS]
    specs += [("station_name", RAW_STATION_KEY, "station_text")]
    specs += [(m, RAW_MEASURE_KEYS[m], "double") for m in MEASURES]
    typed = typed_values(records, specs, keep=RECORD_ID)
    date = calendar_date(whole_number(F.col("year")), whole_number(F.col("month")), whole_number(F.col("day")))
    return typed.select(*RECORD_ID, date.alias("date"), "year", "month", "day", "station_name", *MEASURES)


def dedupe_daily(validated: DataFrame) -> DataFrame:
    """One row per station and date: the first in archive order (smallest entry_id, then
    record_index). ``min_by`` combines map-side, so repeats collapse before the shuffle."""
    rest = [c for c in DAILY_COLUMNS if c not in DAILY_KEY]
    first = F.min_by(F.struct(*rest), F.struct("entry_id", "record_index"))
    return (
        validated.groupBy(*DAILY_KEY)
        .agg(first.alias("_first"))
        .select(*DAILY_KEY, "_first.*")
        .select(*DAILY_COLUMNS)
    )


def duplicate_conflicts(daily: DataFrame) -> DataFrame:
    """Station-days present more than once, and whether the repeats agree on every
    measure (nulls equal to nulls)."""
    return (
        daily.groupBy(*DAILY_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*MEASURES)).alias("n_versions"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_versions") > 1)
    )


def daily_from_archive(archive: DataFrame, rules: DailyRules = DailyRules()) -> DataFrame:
    """Convenience: flatten the archive and build the daily table in one plan."""
    return build_daily(archive_records(archive), rules)
