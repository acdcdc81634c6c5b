import math
import random

import numpy as np
import pytest

from skyledger.operators.decomposition import decompose, local_lines, seasonal_trend_decomposition
from skyledger.schema import CORE_FEATURES

FEATURE = "temperature_mean_mean"


def plain_line(values, at, span):
    """A weighted straight-line fit at one point, by the normal equations."""
    near = sorted(range(len(values)), key=lambda i: (abs(i - at), i))[:span]
    reach = max(abs(i - at) for i in near)
    w = [(1 - (abs(i - at) / reach) ** 3) ** 3 for i in near]
    slope, base = np.polyfit([i - at for i in near], [values[i] for i in near], 1, w=np.sqrt(w))
    return base


def test_local_lines_match_weighted_least_squares():
    rng = random.Random(1)
    values = np.array([rng.gauss(0, 1) for _ in range(40)])
    for span in (7, 13, 23):
        expected = [plain_line(values, at, span) for at in range(-1, 41)]
        assert local_lines(values, span, beyond=1) == pytest.approx(expected, abs=1e-9)


def test_planted_trend_and_season_come_back():
    n = np.arange(240)
    trend, season = 10 + 0.01 * n, 8 * np.sin(2 * np.pi * n / 12) * (1 + n / 600)
    noise = np.array([random.Random(int(i)).gauss(0, 0.2) for i in n])
    got_trend, got_season = decompose(trend + season + noise)
    assert np.abs(got_trend - trend).max() < 0.25 and np.abs(got_season - season).max() < 0.5


def months(spark, values):
    """Evaluable months from ``{(station, place): value}``; all features share the value."""
    covers = dict.fromkeys(c for _, c in CORE_FEATURES)
    schema = "station_name string, year bigint, month bigint, n_days_rows bigint, " + ", ".join(
        [f"{f} double" for f, _ in CORE_FEATURES] + [f"{c} double" for c in covers]
    )
    rows = [(s, p // 12, p % 12 + 1, 30, *[v] * len(CORE_FEATURES), *[1.0] * len(covers)) for (s, p), v in values.items()]
    return spark.createDataFrame(rows, schema)


def test_series_with_gaps(spark):
    """Invented stations: A misses months, B is a month too short, C never has a July."""
    start, values = 1990 * 12 + 4, {}
    for i in range(120):
        v = 10 + 5 * math.sin(i / 12 * 2 * math.pi) + (i * 7 % 5) / 10
        if i % 17 != 5:
            values["A", start + i] = v
        if i < 83:
            values["B", start + i] = v
        if (start + i) % 12 != 6:
            values["C", start + i] = v
    got = sorted(seasonal_trend_decomposition(months(spark, values)).collect(), key=lambda r: (r.year, r.month))
    assert [(r.station_name, r.year * 12 + r.month - 1) for r in got] == [("A", start + i) for i in range(120)]
    usual = {m: np.mean([v for (s, p), v in values.items() if s == "A" and p % 12 == m]) for m in range(12)}
    trend, seasonal = decompose(np.array([values.get(("A", start + i), usual[(start + i) % 12]) for i in range(120)]))
    for i, r in enumerate(got):
        assert (r.trend, r.seasonal) == (pytest.approx(trend[i]), pytest.approx(seasonal[i]))
        assert r.observed == values.get(("A", start + i))
        assert r.remainder == (None if r.observed is None else pytest.approx(r.observed - trend[i] - seasonal[i]))
