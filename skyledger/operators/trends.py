"""Seasonal profiles, long-term trends and approximate station summaries.

All are grouped aggregations with mergeable buffers (moments, co-moments, sketches),
so each shuffles one small partial result per group and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seasonal_profile(evaluable: DataFrame, feature: str = "temperature_mean_mean") -> DataFrame:
    """Mean, sample deviation and count of one monthly feature per station, decade and
    calendar month, over the given (evaluable) months."""
    return (
        evaluable.withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("bigint"))
        .groupBy("station_name", "decade", "month")
        .agg(
            F.count(feature).alias("n_months"),
            F.avg(feature).alias("mean"),
            F.stddev_samp(feature).alias("std"),
        )
    )


def long_term_trend(evaluable: DataFrame, feature: str = "temperature_mean_mean") -> DataFrame:
    """Least-squares slope per decade of one feature on the year, and the squared
    correlation, per station and calendar month."""
    rows = evaluable.where(F.col(feature).isNotNull()).select(
        "station_name", "month", F.col("year").cast("double").alias("x"), F.col(feature).cast("double").alias("y")
    )
    g = rows.groupBy("station_name", "month").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
    )
    slope = F.when(F.col("vx") > 0, F.lit(10.0) * F.col("cxy") / F.col("vx"))
    r2 = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return g.select("station_name", "month", "n_years", slope.alias("slope_per_decade"), r2.alias("r2"))


def approx_distinct_station_days(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct dates per station (relative standard error
    ``rsd``)."""
    return daily.groupBy("station_name").agg(F.approx_count_distinct("date", rsd).alias("approx_days"))


def approx_station_percentiles(daily: DataFrame, column: str = "temperature_mean", accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of a daily column per station, with a
    rank error of at most ``n / accuracy``; each is one of the observed values."""
    q = F.percentile_approx(column, [0.05, 0.5, 0.95], accuracy)
    return (
        daily.where(F.col(column).isNotNull())
        .groupBy("station_name")
        .agg(q.alias("_q"))
        .select("station_name", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))
    )


def approx_station_thresholds(scored: DataFrame, quantile: float = 0.99, accuracy: int = 10000) -> DataFrame:
    """Per-station threshold from a mergeable quantile sketch of the anomaly scores; one
    of the station's scores, within ``n / accuracy`` ranks of the exact quantile."""
    return scored.groupBy("station_name").agg(
        F.percentile_approx("anomaly_score", quantile, accuracy).alias("threshold_p99")
    )


def regional_series(
    evaluable: DataFrame, feature: str, first_year: int = 1991, last_year: int = 2020, min_years: int = 10
) -> DataFrame:
    """One row per month: how far the region's stations were from their own normals.

    A station's normal is its mean for the calendar month over ``first_year`` to
    ``last_year``, from at least ``min_years`` rows. Departures from it, unlike the values,
    do not shift when a warm or cold station opens or closes.
    """
    value = F.col(feature).cast("double")
    base = F.when(F.col("year").between(first_year, last_year), value)
    same_month = Window.partitionBy("station_name", "month")
    departures = evaluable.where(value.isNotNull()).select(
        "year", "month",
        F.when(F.count(base).over(same_month) >= min_years, value - F.avg(base).over(same_month)).alias("_d"),
    )
    return departures.where(F.col("_d").isNotNull()).groupBy("year", "month").agg(
        F.count("_d").alias("n_stations"), F.avg("_d").alias("mean_departure"),
        F.min("_d").alias("lowest_departure"), F.max("_d").alias("highest_departure"),
    )
