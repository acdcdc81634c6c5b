"""Stations that move together, and what they tell about each other's readings.

No coordinates are known, so a station's neighbours are those whose temperature changes
from day to day run most alike. They fill each other's missing days and show when one of
them shifts against the rest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATION = "station_name"
_BLOCK = 256  # stations compared at once
_YEARS = 10  # and the years of their values that meet in one task
_SUMS = ["n", "sx", "sy", "sxx", "syy", "sxy"]


def daily_values(daily: DataFrame, measure: str = "temperature_mean") -> DataFrame:
    """One ``value`` per station and date: the greatest reading of the day. Days without
    a reading have no row; repeated rows change nothing."""
    reading = F.col(measure).cast("double")
    return daily.where(reading.isNotNull() & ~F.isnan(reading)).groupBy(STATION, "date").agg(F.max(reading).alias("value"))


def daily_changes(values: DataFrame) -> DataFrame:
    """``change`` of each value since the calendar day before, where both days have one."""
    days = Window.partitionBy(STATION).orderBy("date")
    before = F.lag(F.struct("date", "value")).over(days)
    return (
        values.withColumn("_before", before)
        .where(F.date_add("_before.date", 1) == F.col("date"))
        .select(STATION, "date", (F.col("value") - F.col("_before.value")).alias("change"))
    )


def _pairs(one, other, sums) -> pd.DataFrame:
    names = {"one": pd.Series(one, dtype=object), "other": pd.Series(other, dtype=object)}
    return pd.DataFrame({**names, **dict(zip(_SUMS, sums))})


def _matrix(part: pd.DataFrame, names: np.ndarray) -> np.ndarray:
    """Changes of one year, a row per day and a column per station; NaN where there is none."""
    out, column = np.full((367, len(names)), np.nan), {name: i for i, name in enumerate(names)}
    for name, days, changes in zip(part[STATION], part["days"], part["changes"]):
        out[days, column[name]] = changes
    return out


def _pair_sums(part: pd.DataFrame) -> pd.DataFrame:
    """Sums over the common dates of all pairs of stations from two blocks, as products of
    their value matrices, year by year."""
    first, second = int(part["first"].iloc[0]), int(part["second"].iloc[0])
    names_x, names_y = (np.array(sorted(set(part.loc[part["block"] == b, STATION])), dtype=object) for b in (first, second))
    if not len(names_x) or not len(names_y):  # a decade in which one block has no station
        return _pairs([], [], [[]] * len(_SUMS))
    sums = np.zeros((len(_SUMS), len(names_x), len(names_y)))
    for _, year in part.groupby("year"):
        x, y = _matrix(year[year["block"] == first], names_x), _matrix(year[year["block"] == second], names_y)
        has_x, has_y = ((~np.isnan(m)).astype(float) for m in (x, y))
        x, y = np.nan_to_num(x), np.nan_to_num(y)
        for i, (a, b) in enumerate([(has_x, has_y), (x, has_y), (has_x, y), (x * x, has_y), (has_x, y * y), (x, y)]):
            sums[i] += a.T @ b
    wanted = sums[0] > 0
    if first == second:
        wanted &= names_x[:, None] < names_y[None, :]
    at_x, at_y = np.nonzero(wanted)
    return _pairs(names_x[at_x], names_y[at_y], [s[at_x, at_y] for s in sums])


def change_correlations(values: DataFrame, min_common: int = 20) -> DataFrame:
    """Pearson correlation of the daily changes of each pair of stations, once per pair
    (``one``, ``other``), with ``n_common``, the dates on which both changed.

    Stations are dealt into blocks, and each pair of blocks is compared per decade by
    matrix products, so a task holds the values of at most a few hundred stations and only
    sums are shuffled per pair. A station's changes of a year travel as one row of plain numbers. Pairs with fewer than ``min_common`` common dates, or with a
    station that never varies over them, are left out.
    """
    changes = daily_changes(values)
    n_blocks = changes.select(F.count_distinct(STATION)).first()[0] // _BLOCK + 1
    block = F.pmod(F.xxhash64(STATION), F.lit(n_blocks)).cast("int")
    years = changes.groupBy(STATION, F.year("date").alias("year")).agg(
        F.collect_list(F.struct(F.dayofyear("date").alias("day"), "change")).alias("c")
    )
    dealt = years.select(
        STATION, "year", F.col("c.day").alias("days"), F.col("c.change").alias("changes"), block.alias("block"),
        F.floor(F.col("year") / _YEARS).alias("years"),
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("partner"),
    ).withColumns({"first": F.least("block", "partner"), "second": F.greatest("block", "partner")})
    sums = dealt.groupBy("first", "second", "years").applyInPandas(
        _pair_sums, "one string, other string, " + ", ".join(f"{s} double" for s in _SUMS)
    ).groupBy("one", "other").agg(*(F.sum(s).alias(s) for s in _SUMS))
    n = F.col("n")
    spread_x, spread_y = n * F.col("sxx") - F.col("sx") ** 2, n * F.col("syy") - F.col("sy") ** 2
    varies = (spread_x > 1e-10 * n * F.col("sxx")) & (spread_y > 1e-10 * n * F.col("syy"))
    correlation = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (F.sqrt(spread_x) * F.sqrt(spread_y))
    return sums.where((n >= min_common) & varies).select(
        "one", "other", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)).alias("correlation"),
        n.cast("bigint").alias("n_common"),
    )


def nearest_stations(values: DataFrame, most: int = 5) -> DataFrame:
    """For each station the ``most`` stations with the highest correlation of daily
    changes, ``rank`` 1 first. Correlations equal to twelve decimals are ties, broken by
    name. Stations without a usable pair have no row."""
    pairs = change_correlations(values)
    both = pairs.select(F.col("one").alias(STATION), F.col("other").alias("neighbour"), "correlation", "n_common").unionByName(
        pairs.select(F.col("other").alias(STATION), F.col("one").alias("neighbour"), "correlation", "n_common")
    )
    order = Window.partitionBy(STATION).orderBy(F.round("correlation", 12).desc(), "neighbour")
    return (
        both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        .select(STATION, "rank", "neighbour", "correlation", "n_common")
    )


def _beside(values: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Each station's rows beside its neighbours' values (``other``) of the same date."""
    theirs = values.select(F.col(STATION).alias("neighbour"), "date", F.col("value").alias("other"))
    return values.join(neighbours.select(STATION, "neighbour"), STATION).join(theirs, ["neighbour", "date"])


def fill_gaps(values: DataFrame, neighbours: DataFrame) -> DataFrame:
    """An unbroken series per station, from its first to its last date.

    A missing day gets the plain mean of its neighbours' estimates (``n_neighbours`` of
    them; null if there are none). Each neighbour's estimate is the least-squares line of the
    station's values on the neighbour's, over all dates that both have, at that day's value.
    Estimates are marked and never serve for others.
    """
    lines = _beside(values, neighbours).groupBy(STATION, "neighbour").agg(
        F.regr_slope("value", "other").alias("slope"), F.regr_intercept("value", "other").alias("base")
    )
    span = values.groupBy(STATION).agg(F.min("date").alias("start"), F.max("date").alias("end"))
    calendar = span.select(STATION, F.explode(F.sequence("start", "end")).alias("date"))
    missing = calendar.join(values.select(STATION, "date"), [STATION, "date"], "left_anti")
    estimates = (
        missing.join(lines, STATION)
        .join(values.select(F.col(STATION).alias("neighbour"), "date", F.col("value").alias("other")), ["neighbour", "date"])
        .groupBy(STATION, "date")
        .agg(F.avg(F.col("base") + F.col("slope") * F.col("other")).alias("estimate"), F.count(F.lit(1)).alias("n"))
    )
    filled = missing.join(estimates, [STATION, "date"], "left").select(
        STATION, "date", F.col("estimate").alias("temperature_mean"), F.lit(True).alias("is_estimated"),
        F.coalesce("n", F.lit(0)).cast("int").alias("n_neighbours"),
    )
    return filled.unionByName(values.select(
        STATION, "date", F.col("value").alias("temperature_mean"), F.lit(False).alias("is_estimated"),
        F.lit(0).alias("n_neighbours"),
    ))


def departures(values: DataFrame, neighbours: DataFrame) -> DataFrame:
    """How far each station lies from its neighbours on a date (``d``): the mean over them
    of station minus neighbour, less that difference's mean for the time of year."""
    season = Window.partitionBy(STATION, "neighbour", F.month("date"))
    gap = F.col("value") - F.col("other")
    return (
        _beside(values, neighbours).select(STATION, "date", (gap - F.avg(gap).over(season)).alias("gap"))
        .groupBy(STATION, "date").agg(F.avg("gap").alias("d"))
    )


def largest_shift(series: DataFrame, least: int = 30) -> DataFrame:
    """The day on which each station's ``d`` shifts most.

    Every split of the series with at least ``least`` values on either side is rated by
    how far both means lie from the overall one, in units of the spread; the highest
    ``statistic`` counts, ties to the earliest. ``break_date`` is the first date after
    the split, ``shift`` the later mean minus the earlier. Series that are too short or
    don't vary have no row.
    """
    whole = Window.partitionBy(STATION)
    so_far = whole.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    k, n, total, before = F.col("k"), F.col("n"), F.col("total"), F.col("before")
    early, late, mean = before / k, (total - before) / (n - k), total / n
    statistic = (k * (early - mean) ** 2 + (n - k) * (late - mean) ** 2) / F.col("s") ** 2
    splits = series.select(
        STATION, "date", F.count("d").over(so_far).alias("k"), F.sum("d").over(so_far).alias("before"),
        F.count("d").over(whole).alias("n"), F.sum("d").over(whole).alias("total"), F.stddev_samp("d").over(whole).alias("s"),
    ).where((k >= least) & (n - k >= least) & (F.col("s") > 1e-12))
    rated = splits.select(
        STATION, F.struct(
            statistic.alias("statistic"), (-k).alias("order"), F.col("date").alias("break_date"), k.alias("n_before"),
            (n - k).alias("n_after"), (late - early).alias("shift"),
        ).alias("split"),
    )
    return rated.groupBy(STATION).agg(F.max("split").alias("split")).select(
        STATION, "split.break_date", "split.n_before", "split.n_after", "split.shift", "split.statistic"
    )
