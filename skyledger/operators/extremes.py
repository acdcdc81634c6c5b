"""Climate indices, spells and stuck sensors: what runs of days say about a station.

All work starts from one row per station and date, made by an aggregation that combines
repeated rows before the shuffle. Runs are found by subtracting a row number from the date:
within an unbroken run the difference stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schema import DAILY_KEY, MEASURES


def _run_start(*keys: str) -> Column:
    """A number shared by the rows of ``keys`` whose dates follow each other."""
    return F.unix_date("date") - F.row_number().over(Window.partitionBy(*keys).orderBy("date"))


def annual_climate_indices(daily: DataFrame) -> DataFrame:
    """One row per station and year: days with frost, ice, summer heat, tropical nights and
    heavy rain, the wettest day and five days, and the longest dry and wet spells.

    A date's rows count as one day with the greatest reading of each measure. Spells and
    five-day sums stay within the year; a missing date or reading ends them.
    """
    days = daily.groupBy(*DAILY_KEY).agg(
        *[F.max(m).alias(m) for m in ("temperature_min", "temperature_max", "precipitation")]
    ).withColumns({"year": F.year("date").cast("bigint"), "_day": F.unix_date("date")})
    station_year = ["station_name", "year"]
    five = Window.partitionBy(*station_year).orderBy("_day").rangeBetween(-4, 0)
    rain = F.col("precipitation")
    runs = days.withColumns({
        "_five": F.when(F.count(rain).over(five) == 5, F.sum(rain).over(five)),
        "_wet": rain >= 1,
    }).withColumn("_run", _run_start(*station_year, "_wet"))

    def count(test: Column, name: str) -> Column:
        return F.count_if(test).alias(name)

    low, high = F.col("temperature_min"), F.col("temperature_max")
    tallies = [
        count(F.lit(True), "n_days"),
        count(low.isNotNull() & high.isNotNull(), "n_temperature_days"),
        count(rain.isNotNull(), "n_rain_days"),
        count(low < 0, "frost_days"),
        count(high < 0, "ice_days"),
        count(high > 25, "summer_days"),
        count(low > 20, "tropical_nights"),
        count(rain >= 20, "heavy_rain_days"),
    ]
    names = [
        "n_days", "n_temperature_days", "n_rain_days", "frost_days", "ice_days", "summer_days", "tropical_nights",
        "heavy_rain_days",
    ]
    per_run = runs.groupBy(*station_year, "_wet", "_run").agg(
        *tallies, F.max(rain).alias("max_1day_rain"), F.max("_five").alias("max_5day_rain")
    )

    def longest(wet: bool, name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("_wet") == wet, F.col("n_days"))), F.lit(0)).alias(name)

    return per_run.groupBy(*station_year).agg(
        *[F.sum(n).alias(n) for n in names],
        F.max("max_1day_rain").alias("max_1day_rain"),
        F.max("max_5day_rain").alias("max_5day_rain"),
        longest(False, "longest_dry_spell"),
        longest(True, "longest_wet_spell"),
    )


def stuck_sensor_runs(daily: DataFrame, min_days: int = 5) -> DataFrame:
    """Periods of at least ``min_days`` consecutive dates on which a sensor gave exactly the
    same reading. Rain is left out, as dry weather repeats itself.

    A date whose rows disagree on a measure has no reading of it.
    """
    measures = [m for m in MEASURES if m != "precipitation"]
    days = daily.groupBy(*DAILY_KEY).agg(
        *[F.min(m).cast("double").alias(f"{m}__min") for m in measures],
        *[F.max(m).cast("double").alias(f"{m}__max") for m in measures],
    )
    readings = days.select(*DAILY_KEY, F.inline(F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            # Negative zero reads as zero.
            F.when(F.col(f"{m}__min") == F.col(f"{m}__max"), F.when(F.col(f"{m}__min") == 0, 0.0).otherwise(F.col(f"{m}__min"))).alias("value"),
        )
        for m in measures
    ]))).where(F.col("value").isNotNull())
    keys = ["station_name", "measure", "value"]
    return (
        readings.withColumn("_run", _run_start(*keys))
        .groupBy(*keys, "_run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n_days"))
        .where(F.col("n_days") >= min_days)
        .select("station_name", "measure", "start_date", "end_date", "n_days", "value")
    )


def _calendar_day() -> Column:
    """1 to 365; 29 February counts as 28 February."""
    leap = F.dayofyear(F.make_date(F.year("date"), F.lit(12), F.lit(31))) == 366
    day = F.dayofyear("date")
    return F.when(leap & (day >= 60), day - 1).otherwise(day)


def temperature_spells(daily: DataFrame, percent: int = 90, around: int = 15, min_days: int = 3) -> DataFrame:
    """Heat waves (``warm``, by the daily maximum) and cold spells (``cold``, by the daily
    minimum): at least ``min_days`` consecutive dates that are extreme for the time of year.

    A date is extreme if at least ``percent`` of a hundred values within ``around`` calendar
    days, over all years, lie strictly on its milder side. That holds exactly if it lies
    beyond one ranked value of that window, which is found once per calendar day.
    """
    days = daily.groupBy(*DAILY_KEY).agg(F.max("temperature_max").alias("warm"), F.min("temperature_min").alias("cold"))
    # Cold values change sign, so that greater is more extreme for both kinds.
    values = days.select(*DAILY_KEY, _calendar_day().alias("_day"), F.inline(F.array(
        F.struct(F.lit("warm").alias("kind"), F.col("warm").alias("_value")),
        F.struct(F.lit("cold").alias("kind"), (-F.col("cold")).alias("_value")),
    ))).where(F.col("_value").isNotNull())
    keys = ["station_name", "kind"]
    # A calendar day holds one value a year. Days near the year's end stand on both sides of it.
    by_day = values.groupBy(*keys, "_day").agg(F.collect_list("_value").alias("_values")).select(
        *keys, "_values", F.explode(F.array(F.col("_day") - 365, F.col("_day"), F.col("_day") + 365)).alias("_day")
    ).where(F.col("_day").between(1 - around, 365 + around))
    near = Window.partitionBy(*keys).orderBy("_day").rangeBetween(-around, around)
    window = F.array_sort(F.flatten(F.collect_list("_values").over(near)))
    limits = by_day.withColumn("_window", window).where(F.col("_day").between(1, 365)).select(
        *keys, "_day", F.expr(f"element_at(_window, cast((size(_window) * {percent} + 99) div 100 as int))").alias("_limit")
    )
    extreme = values.join(limits, [*keys, "_day"]).where(F.col("_value") > F.col("_limit"))
    return (
        extreme.withColumn("_run", _run_start(*keys))
        .groupBy(*keys, "_run")
        .agg(
            F.min("date").alias("start_date"), F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("n_days"), F.max("_value").alias("_value"),
        )
        .where(F.col("n_days") >= min_days)
        .select(*keys, "start_date", "end_date", "n_days",
                F.when(F.col("kind") == "cold", -F.col("_value")).otherwise(F.col("_value")).alias("extreme_value"))
    )
