"""Seasonal-trend decomposition of monthly series by repeated local regression (STL)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.anomalies import gate_months

PERIOD = 12
SEASONAL_SPAN, TREND_SPAN, LOW_PASS_SPAN = 7, 23, 13
MIN_MONTHS = 84  # seven years: one seasonal span


def local_lines(values: np.ndarray, span: int, beyond: int = 0) -> np.ndarray:
    """At every point, and at ``beyond`` points past either end, the value of a straight line
    fitted to the ``span`` nearest points, with tricube weights."""
    at = np.arange(-beyond, len(values) + beyond)
    start = np.clip(at - span // 2, 0, len(values) - span)
    near = start[:, None] + np.arange(span)
    off = near - at[:, None]
    distance = np.abs(off)
    weights = (1 - (distance / distance.max(axis=1, keepdims=True)) ** 3) ** 3
    weights /= weights.sum(axis=1, keepdims=True)
    middle = (weights * off).sum(axis=1, keepdims=True)
    spread = (weights * (off - middle) ** 2).sum(axis=1, keepdims=True)
    return (values[near] * weights * (1 - middle * (off - middle) / spread)).sum(axis=1)


def _moving_mean(values: np.ndarray, width: int) -> np.ndarray:
    return np.convolve(values, np.full(width, 1 / width), "valid")


def decompose(values: np.ndarray, passes: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Trend and seasonal part of a monthly series without gaps, of at least MIN_MONTHS."""
    trend = np.zeros(len(values))
    for _ in range(passes):
        cycle = np.empty(len(values) + 2 * PERIOD)
        for month in range(PERIOD):
            cycle[month::PERIOD] = local_lines((values - trend)[month::PERIOD], SEASONAL_SPAN, beyond=1)
        slow = _moving_mean(_moving_mean(_moving_mean(cycle, PERIOD), PERIOD), 3)
        seasonal = cycle[PERIOD:-PERIOD] - local_lines(slow, LOW_PASS_SPAN)
        trend = local_lines(values - seasonal, TREND_SPAN)
    return trend, seasonal


def _station_parts(months: pd.DataFrame) -> pd.DataFrame:
    """One station's observed months as a whole series with its parts."""
    place = (months["year"] * 12 + months["month"] - 1).to_numpy()
    observed = np.full(place.max() - place.min() + 1, np.nan)
    observed[place - place.min()] = months["observed"]
    at = np.arange(place.min(), place.max() + 1)
    usual = months.groupby("month")["observed"].mean()
    if len(observed) < MIN_MONTHS or len(usual) < PERIOD:
        at = observed = trend = seasonal = np.zeros(0)
    else:
        trend, seasonal = decompose(np.where(np.isnan(observed), usual.to_numpy()[at % 12], observed))
    return pd.DataFrame({
        "station_name": pd.Series([months["station_name"].iloc[0]] * len(at), dtype=object), "year": at // 12, "month": at % 12 + 1,
        "observed": observed, "trend": trend, "seasonal": seasonal, "remainder": observed - trend - seasonal,
    })


def seasonal_trend_decomposition(monthly: DataFrame, feature: str = "temperature_mean_mean") -> DataFrame:
    """Each station's monthly ``feature`` as ``trend`` plus ``seasonal`` plus ``remainder``.

    The series runs from the station's first evaluable month to its last. A month without a
    value is filled with the station's mean for that month of the year; its ``observed`` and
    ``remainder`` are null. Series under seven years, or in which a month of the year never
    has a value, are left out. A station's months are bounded by the calendar, so each
    series fits in a task.
    """
    observed = gate_months(monthly).where(F.col("is_evaluable") & F.col(feature).isNotNull())
    months = observed.select("station_name", "year", "month", F.col(feature).cast("double").alias("observed"))
    parts = months.groupBy("station_name").applyInPandas(
        _station_parts, "station_name string, year bigint, month bigint, observed double, trend double, seasonal double, "
        "remainder double",
    )
    return parts.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("observed", "remainder")})
