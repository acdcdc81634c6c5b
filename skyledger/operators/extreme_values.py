"""What a station must expect: drought ratings and levels that return once in many years.

Spark gathers the samples of every station; what reaches a Python worker is one row per
month or per station and measure, with a distribution to fit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.distributions import gamma_cdf, gamma_shape
from skyledger.schema import KEYS

EXTREMES = ("precipitation", "temperature_max", "wind_speed_max")
RETURN_PERIODS = (10, 50, 100)
_LIMIT = 3.0  # of the rain index either way


def _rated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    normal = NormalDist()
    bounds = normal.cdf(-_LIMIT), normal.cdf(_LIMIT)
    for batch in batches:
        fits = ((batch["n_wet"] >= 10) & (batch["lowest"] < batch["highest"])).to_numpy()
        rows, index = batch[fits], np.full(len(batch), np.nan)
        if len(rows):
            spread = np.maximum(np.log(rows["mean_rain"]) - rows["mean_log"], 1e-15).to_numpy()
            shape = gamma_shape(spread)
            below = gamma_cdf(shape, shape * (rows["rain"] / rows["mean_rain"]).to_numpy())
            dry = rows["dry_share"].to_numpy()
            index[fits] = [normal.inv_cdf(p) for p in np.clip(dry + (1 - dry) * below, *bounds)]
        yield batch[[*KEYS, "rain", "dry_share", "n_wet"]].assign(spi=index)


def standardised_rain_index(monthly: DataFrame, n_months: int = 3) -> DataFrame:
    """How dry or wet the last ``n_months`` were for the station and the time of year, on the
    scale of a standard normal variable (``spi``, -3 to 3; drought is low).

    A month is used if it has 28 daily rows, 80% of them with a rain reading; its season
    needs all its months. ``rain`` is their mean of daily rain. It is rated among the same
    seasons of all years: ``dry_share`` of them had no rain; to the ``n_wet`` others a gamma
    distribution is fitted by maximum likelihood. ``spi`` is null below ten wet seasons or if
    they are all equal.
    """
    usable = (F.col("n_days_rows") >= 28) & (F.col("precipitation_coverage") >= 0.80) & F.col("precipitation_mean").isNotNull()
    months = monthly.where(usable).groupBy(*KEYS).agg(F.max("precipitation_mean").alias("rain"))
    season = Window.partitionBy("station_name").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(1 - n_months, 0)
    seasons = months.select(*KEYS, F.count("rain").over(season).alias("_n"), F.avg("rain").over(season).alias("rain"))
    alike = Window.partitionBy("station_name", "month")
    wet = F.when(F.col("rain") > 0, F.col("rain"))
    return (
        seasons.where(F.col("_n") == n_months)
        .select(
            *KEYS, "rain", F.avg((F.col("rain") == 0).cast("double")).over(alike).alias("dry_share"),
            F.count(wet).over(alike).alias("n_wet"), F.avg(wet).over(alike).alias("mean_rain"),
            F.avg(F.log(wet)).over(alike).alias("mean_log"), F.min(wet).over(alike).alias("lowest"), F.max(wet).over(alike).alias("highest"),
        )
        .mapInPandas(
            _rated, "station_name string, year bigint, month bigint, rain double, dry_share double, n_wet bigint, spi double"
        )
        .withColumn("spi", F.nanvl("spi", F.lit(None).cast("double")))
    )


def l_moments(sample: np.ndarray) -> tuple[float, float, float]:
    """The first three unbiased L-moments of a sample."""
    x, n = np.sort(sample), len(sample)
    i = np.arange(n)
    b0, b1 = x.mean(), (x * i).sum() / (n * (n - 1))
    b2 = (x * i * (i - 1)).sum() / (n * (n - 1) * (n - 2))
    return b0, 2 * b1 - b0, 6 * b2 - 6 * b1 + b0


def _skewness(k: float) -> float:
    """L-skewness of an extreme value distribution with shape ``k``; falls as k rises."""
    return 2 * (math.log(3) / math.log(2) if k == 0 else math.expm1(-k * math.log(3)) / math.expm1(-k * math.log(2))) - 3


def fit_extremes(sample: np.ndarray) -> tuple[float, float, float] | None:
    """Location, scale and shape of the generalised extreme value distribution with the
    sample's L-moments; None if there is none."""
    mean, spread, third = l_moments(sample)
    if spread <= 1e-12 * max(1.0, abs(mean)) or not _skewness(60.0) < third / spread < _skewness(-1 + 1e-12):
        return None
    low, high = -1 + 1e-12, 60.0
    while high - low > 1e-15 * max(1.0, abs(low)):
        k = (low + high) / 2
        if k in (low, high):
            break
        low, high = (k, high) if _skewness(k) > third / spread else (low, k)
    k = (low + high) / 2
    gamma = math.gamma(1 + k)
    if abs(k) < 1e-5:  # both terms as series around 0, where they would cancel
        euler = 0.5772156649015329
        scale, offset = spread / math.log(2) / (gamma * (1 - k * math.log(2) / 2)), euler - k * (euler**2 / 2 + math.pi**2 / 12)
    else:
        scale, offset = -spread * k / (math.expm1(-k * math.log(2)) * gamma), (1 - gamma) / k
    return mean - scale * offset, scale, k


def level(fit: tuple[float, float, float], period: float) -> float:
    """The value exceeded in a year with probability 1 / ``period``."""
    location, scale, k = fit
    y = math.log(-math.log1p(-1 / period))
    return location - scale * (y if abs(k) < 1e-12 else math.expm1(k * y) / k)


def _levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["station_name", "measure", "return_period", "n_years", "level"]
    for batch in batches:
        rows = []
        for station, measure, sample in zip(batch["station_name"], batch["measure"], batch["maxima"]):
            fit = fit_extremes(np.asarray(sample, float))
            rows += [(station, measure, t, len(sample), level(fit, t) if fit else np.nan) for t in RETURN_PERIODS]
        yield pd.DataFrame(rows, columns=names)


def return_levels(monthly: DataFrame) -> DataFrame:
    """Daily rain, heat and gusts that each station must expect once in 10, 50 and 100 years.

    A year counts for a measure with at least 292 valid days; stations need ten such years.
    The distribution of yearly maxima has the L-moments of the sample, which a single freak
    year bends less than ordinary moments. ``level`` is null if the maxima are all equal.
    """
    months = monthly.dropDuplicates(KEYS)
    per_measure = F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(f"{m}_max").cast("double").alias("top"), F.col(f"{m}_n_valid_days").alias("days"))
        for m in EXTREMES
    ))
    years = months.select("station_name", "year", F.inline(per_measure)).groupBy("station_name", "measure", "year").agg(
        F.max("top").alias("top"), F.sum("days").alias("days")
    )
    samples = years.where("days >= 292 and top is not null").groupBy("station_name", "measure").agg(
        F.array_sort(F.collect_list("top")).alias("maxima")  # a station has one a year
    )
    return samples.where(F.size("maxima") >= 10).mapInPandas(
        _levels, "station_name string, measure string, return_period int, n_years bigint, level double"
    ).withColumn("level", F.nanvl("level", F.lit(None).cast("double")))
