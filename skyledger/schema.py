"""Data model of the station panel: raw keys, measures, bounds and anomaly features.

Everything here is plain data so that jobs can take other values as parameters.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw archive keys of the date parts and the station, as the download site names them.
RAW_YEAR_KEY = "anno"
RAW_MONTH_KEY = "mese"
RAW_DAY_KEY = "giorno*"
RAW_STATION_KEY = "stazione"

# Raw archive key of each measure, in measure order (the site's Italian column headers).
RAW_MEASURE_KEYS = {
    "precipitation": "Pioggia mm",
    "temperature_min": "Temp. min °C",
    "temperature_mean": "Temp. med °C",
    "temperature_max": "Temp. max °C",
    "humidity_min": "Umidita' min %",
    "humidity_mean": "Umidita' med %",
    "humidity_max": "Umidita' max %",
    "wind_speed_mean": "Vento med km/h",
    "wind_speed_max": "Vento max km/h",
    "wind_direction_max": "Dir. V. max °N",
    "solar_radiation": "Radiaz. KJ/m2",
    "pressure_mean": "Press. med hPa",
}

# The 16 known raw keys and their canonical column names, in output order.
RAW_FIELD_NAMES = {
    RAW_YEAR_KEY: "year",
    RAW_MONTH_KEY: "month",
    RAW_DAY_KEY: "day",
    RAW_STATION_KEY: "station_name",
    **{raw: name for name, raw in RAW_MEASURE_KEYS.items()},
}

MEASURES = list(RAW_MEASURE_KEYS)
INTEGER_MEASURES = ["wind_direction_max"]
FLOAT_MEASURES = [m for m in MEASURES if m not in INTEGER_MEASURES]
# Measures summarised by mean, min, max and sample deviation in the monthly table.
SPREAD_MEASURES = [m for m in FLOAT_MEASURES if m != "precipitation"]

KEYS = ["station_name", "year", "month"]
DAILY_KEY = ["station_name", "date"]

# Inclusive bounds of the daily schema; None means unbounded on that side.
MEASURE_BOUNDS = {
    "precipitation": (0.0, None),
    "temperature_min": (-50.0, 50.0),
    "temperature_mean": (-50.0, 50.0),
    "temperature_max": (-50.0, 50.0),
    "humidity_min": (0.0, 100.0),
    "humidity_mean": (0.0, 100.0),
    "humidity_max": (0.0, 100.0),
    "wind_speed_mean": (0.0, None),
    "wind_speed_max": (0.0, None),
    "wind_direction_max": (0, 360),
    "solar_radiation": (0.0, None),
    "pressure_mean": (800.0, 1050.0),
}
MIN_YEAR = 1900

# Columns the raw audit checks against their bounds.
AUDIT_RANGE_COLUMNS = [
    "temperature_min", "temperature_mean", "temperature_max",
    "humidity_min", "humidity_mean", "humidity_max",
    "pressure_mean",
]

# Core anomaly features in tie-break order, each with the coverage column of its measure.
CORE_FEATURES = [
    ("precipitation_sum", "precipitation_coverage"),
    ("precipitation_rainy_days", "precipitation_coverage"),
    ("temperature_min_mean", "temperature_min_coverage"),
    ("temperature_mean_mean", "temperature_mean_coverage"),
    ("temperature_max_mean", "temperature_max_coverage"),
    ("humidity_mean_mean", "humidity_mean_coverage"),
    ("wind_speed_mean_mean", "wind_speed_mean_coverage"),
    ("solar_radiation_mean", "solar_radiation_coverage"),
    ("pressure_mean_mean", "pressure_mean_coverage"),
]

# Variables compared by the similar-month search, in output order.
SIMILARITY_VARIABLES = [
    "temperature_mean", "temperature_max", "temperature_min", "precipitation", "humidity_mean",
]

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("day", T.LongType()),
        T.StructField("station_name", T.StringType()),
    ]
    + [
        T.StructField(m, T.LongType() if m in INTEGER_MEASURES else T.DoubleType())
        for m in MEASURES
    ]
)
DAILY_COLUMNS = DAILY_SCHEMA.fieldNames()


def monthly_stat_names(measure: str) -> list[str]:
    """Statistic fields of one measure in the monthly table, in column order."""
    if measure == "precipitation":
        return ["sum", "max", "mean"]
    if measure == "wind_direction_max":
        return ["median"]
    return ["mean", "min", "max", "std"]


def monthly_flat_columns() -> list[str]:
    """The 73 columns of the flat monthly table, in order."""
    cols = list(KEYS)
    cols += [f"{m}_{s}" for m in MEASURES for s in monthly_stat_names(m)]
    cols.append("n_days_rows")
    cols += [f"{m}_n_valid_days" for m in MEASURES]
    cols.append("precipitation_rainy_days")
    cols += [f"{m}_coverage" for m in MEASURES]
    return cols


def monthly_struct_fields(measure: str) -> list[str]:
    """Fields of one measure's struct in the nested monthly table."""
    fields = monthly_stat_names(measure) + ["n_valid_days"]
    if measure == "precipitation":
        fields.append("rainy_days")
    return fields + ["coverage"]
