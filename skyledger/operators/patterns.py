"""Recurring stretches of weather, starting on any day of the year."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.neighbours import daily_values

_STARTS = 8192  # days of a series whose stretches one task row compares with all others
_PART = 64  # stretches compared at once
_NEARBY = 256  # stretches on either side, by sum, that bound the distance of a part's closest


def _shortlists(stretches: np.ndarray, days: np.ndarray, mine: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Deals the positions ``mine`` into parts, each with the ascending positions of every
    stretch that may be the closest to one of the part.

    ``stretches`` holds a row of values per stretch and ``days`` their first days, ascending.
    The sums of two stretches differ by at most their distance times the root of their length,
    so a part of similar sums is compared only with sums nearby, by one matrix product. Its
    rounding errors are allowed for; the distances that count are computed by the caller.
    """
    n_days = stretches.shape[1]
    if not np.abs(stretches).max(initial=0) < 1e100:  # squares could overflow
        yield from ((part, np.arange(len(days))) for part in np.array_split(mine, len(mine) // _PART + 1))
        return
    by_sum = np.argsort(stretches.sum(axis=1), kind="stable")
    place, ordered = np.argsort(by_sum), stretches[by_sum]
    sums, norms = ordered.sum(axis=1), (ordered**2).sum(axis=1)

    def compare(part: np.ndarray, low: int, high: int) -> tuple[float, np.ndarray]:
        """How far the closest of the stretches ``low`` to ``high`` by sum are at most, and
        which of these may be the closest to one of the part."""
        own = norms[place[part]]
        squares = norms[low:high] - (2 * stretches[part]) @ ordered[low:high].T  # of distances, less ``own``
        around = np.clip(part[:, None] + np.arange(1 - n_days, n_days), 0, len(days) - 1)
        column = place[around] - low
        shared = (np.abs(days[around] - days[part][:, None]) < n_days) & (column >= 0) & (column < high - low)
        squares[np.nonzero(shared)[0], column[shared]] = np.inf
        least = np.maximum(squares.min(axis=1) + own, 0)
        error = 1e-13 * n_days * (own + least)
        reach = np.sqrt(least + error) + 1e-6
        return reach.max(), (squares <= (reach**2 + error - own)[:, None]).any(axis=0)

    mine = by_sum[np.isin(by_sum, mine)]
    for part in np.array_split(mine, len(mine) // _PART + 1) if len(mine) else []:
        middle = place[part[len(part) // 2]]
        reach, _ = compare(part, max(middle - _NEARBY, 0), min(middle + _NEARBY, len(days)))
        width = reach * np.sqrt(n_days)
        low, high = np.searchsorted(sums, [sums[place[part[0]]] - width, sums[place[part[-1]]] + width])
        _, close = compare(part, low, high)
        yield part, np.sort(by_sum[low:high][close])


def closest_stretches(days: np.ndarray, values: np.ndarray, first: int, last: int, n_days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First days, first days of the closest match, and distances of the stretches that start
    at positions ``first`` to ``last`` (exclusive) of a series; ``days`` are numbers in
    ascending order."""
    starts = np.flatnonzero(days[n_days - 1 :] - days[: max(len(days) - n_days + 1, 0)] == n_days - 1)
    at, matches, distances = days[starts], np.zeros(len(starts), np.int64), np.full(len(starts), np.inf)
    stretches = values[starts[:, None] + np.arange(n_days)]
    for part, others in _shortlists(stretches, at, np.flatnonzero((starts >= first) & (starts < last))):
        squares = np.zeros((len(part), len(others)))
        for k in range(n_days):
            squares += (stretches[part, k][:, None] - stretches[others, k][None, :]) ** 2
        distance = np.round(np.sqrt(squares), 6)
        distance[np.abs(at[part][:, None] - at[others][None, :]) < n_days] = np.inf
        if len(others):
            best = distance.argmin(axis=1)  # the earliest of equals
            matches[part], distances[part] = at[others[best]], distance[np.arange(len(part)), best]
    found = np.isfinite(distances)
    return at[found], matches[found], distances[found]


def recurring_patterns(daily: DataFrame, measure: str = "temperature_mean", n_days: int = 14) -> DataFrame:
    """For each stretch of ``n_days`` dates with a value, when the same station came closest
    to repeating it: ``start_date``, ``match_date`` (ties to the earliest) and ``distance``,
    the root of the summed squared differences day by day, to six decimals.

    Stretches that share a date aren't compared; one without any other has no row. Matches
    are exact: only pairs that can't be the closest are spared the comparison day by day. A
    station's series, bounded by the calendar, goes out with every block of starting days, so
    a long record is worked on by many tasks.
    """
    series = daily_values(daily, measure).groupBy("station_name").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), "value"))).alias("series")
    )
    blocks = series.select(
        "station_name", F.col("series.day").alias("days"), F.col("series.value").alias("readings"),
        F.explode(F.sequence(F.lit(0), F.size("series") - 1, F.lit(_STARTS))).alias("first"),
    ).repartition("station_name", "first")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, days, readings, first in zip(batch["station_name"], batch["days"], batch["readings"], batch["first"]):
                start, match, distance = closest_stretches(np.asarray(days, np.int64), np.asarray(readings, float), first, first + _STARTS, n_days)
                if len(start):
                    yield pd.DataFrame({"station_name": name, "start": start, "match": match, "distance": distance})

    found = blocks.mapInPandas(search, "station_name string, start int, match int, distance double")
    return found.select(
        "station_name", F.date_from_unix_date("start").alias("start_date"), F.date_from_unix_date("match").alias("match_date"), "distance"
    )
