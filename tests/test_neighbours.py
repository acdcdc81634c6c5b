import datetime as dt
import random
import statistics
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from helpers import daily_frame
from skyledger.operators import neighbours as N

START = dt.date(2019, 12, 20)


def series(seed=3, n=420, moved=250):
    """Invented stations: A, B and C follow one signal, D its own, E never changes, F is
    short; days are missing everywhere, and C is ``moved`` on that day."""
    rng = random.Random(seed)
    signal = [10 + 5 * rng.gauss(0, 1) for _ in range(n)]
    own = {s: {} for s in "ABCDEF"}
    for i in range(n):
        for s, noise in (("A", 0.3), ("B", 0.6), ("C", 1.0)):
            own[s][i] = round(signal[i] + rng.gauss(0, noise) + (4 if s == "C" and i >= moved else 0), 1)
        own["D"][i] = round(rng.gauss(0, 4), 1)
        own["E"][i] = 7.7
        if i < 15:
            own["F"][i] = signal[i]
    for s in "ABCD":
        for i in rng.sample(range(1, n - 1), 40):
            del own[s][i]
    return {s: {START + dt.timedelta(i): v for i, v in days.items()} for s, days in own.items()}


def rows(stations):
    """Daily rows, every third repeated, some with a lower reading or none."""
    out = [{"station_name": s, "date": d, "temperature_mean": v} for s, days in stations.items() for d, v in days.items()]
    return out + out[::3] + [{**r, "temperature_mean": r["temperature_mean"] - 1} for r in out[::5]] + [
        {**r, "temperature_mean": None} for r in out[::7]
    ]


def plain_neighbours(stations):
    one = dt.timedelta(1)
    changes = {s: {d: v - days[d - one] for d, v in days.items() if d - one in days} for s, days in stations.items()}
    out = {}
    for a in changes:
        found = []
        for b in changes:
            common = sorted(changes[a].keys() & changes[b].keys())
            x, y = [changes[a][d] for d in common], [changes[b][d] for d in common]
            if a != b and len(common) >= 20 and max(x) - min(x) > 1e-9 and max(y) - min(y) > 1e-9:
                found.append((-round(statistics.correlation(x, y), 12), b, len(common)))
        out |= {(a, rank): (b, -r, n) for rank, (r, b, n) in enumerate(sorted(found)[:5], 1)}
    return out


@pytest.mark.parametrize("block", [256, 2])
def test_neighbours_match_plain_correlation(spark, monkeypatch, block):
    """The same with all stations in one block and with blocks of two."""
    monkeypatch.setattr(N, "_BLOCK", block)
    stations = series()
    got = N.nearest_stations(N.daily_values(daily_frame(spark, rows(stations)))).collect()
    expected = plain_neighbours(stations)
    assert {(r.station_name, r["rank"]): (r.neighbour, r.n_common) for r in got} == {k: (b, n) for k, (b, _, n) in expected.items()}
    for r in got:
        assert r.correlation == pytest.approx(expected[r.station_name, r["rank"]][1], abs=1e-9)


def fit(x, y):
    slope, base = statistics.linear_regression(x, y)
    return lambda at: base + slope * at


def test_missing_days_come_from_the_neighbours_lines(spark):
    stations = series()
    near = {}
    for (a, _), (b, _, _) in plain_neighbours(stations).items():
        common = sorted(stations[a].keys() & stations[b].keys())
        near.setdefault(a, {})[b] = fit([stations[b][d] for d in common], [stations[a][d] for d in common])
    values = N.daily_values(daily_frame(spark, rows(stations)))
    got = {(r.station_name, r.date): r for r in N.fill_gaps(values, N.nearest_stations(values)).collect()}
    count = 0
    for s, days in stations.items():
        for i in range((max(days) - min(days)).days + 1):
            d = min(days) + dt.timedelta(i)
            r = got[s, d]
            count += 1
            if d in days:
                assert (r.temperature_mean, r.is_estimated, r.n_neighbours) == (days[d], False, 0)
                continue
            estimates = [line(stations[b][d]) for b, line in near.get(s, {}).items() if d in stations[b]]
            assert (r.is_estimated, r.n_neighbours) == (True, len(estimates))
            assert r.temperature_mean == (pytest.approx(sum(estimates) / len(estimates)) if estimates else None)
    assert count == len(got)


def test_estimates_beat_the_calendar_mean_on_withheld_days(spark):
    stations = series()
    withheld = {d: stations["A"][d] for d in random.Random(1).sample(sorted(stations["A"])[1:-1], 60)}
    kept = {**stations, "A": {d: v for d, v in stations["A"].items() if d not in withheld}}
    values = N.daily_values(daily_frame(spark, rows({s: kept[s] for s in "ABC"})))
    got = {r.date: r.temperature_mean for r in N.fill_gaps(values, N.nearest_stations(values)).where("station_name = 'A'").collect()}
    months = {}
    for d, v in kept["A"].items():
        months.setdefault(d.month, []).append(v)
    error = sum(abs(got[d] - v) for d, v in withheld.items() if got[d] is not None)
    plain = sum(abs(statistics.mean(months[d.month]) - v) for d, v in withheld.items() if got[d] is not None)
    assert error < 0.5 * plain


def plain_break(stations, near):
    gaps = {}
    for b in near:
        common = stations["C"].keys() & stations[b].keys()
        months = {}
        for d in common:
            months.setdefault(d.month, []).append(stations["C"][d] - stations[b][d])
        for d in common:
            gaps.setdefault(d, []).append(stations["C"][d] - stations[b][d] - statistics.mean(months[d.month]))
    dates = sorted(gaps)
    values = [statistics.mean(gaps[d]) for d in dates]
    mean, spread = statistics.mean(values), statistics.variance(values)
    best = None
    for k in range(30, len(values) - 29):
        a, b = statistics.mean(values[:k]), statistics.mean(values[k:])
        t = (k * (a - mean) ** 2 + (len(values) - k) * (b - mean) ** 2) / spread
        if best is None or t > best[-1] + 1e-9:
            best = (dates[k], k, len(values) - k, b - a, t)
    return best


def test_a_moved_station_is_found_on_the_right_day(spark):
    stations = {s: days for s, days in series(n=1200, moved=700).items() if s in "ABC"}
    values = N.daily_values(daily_frame(spark, rows(stations)))
    got = {r.station_name: r for r in N.largest_shift(N.departures(values, N.nearest_stations(values))).collect()}
    expected = plain_break(stations, "AB")
    found = got["C"]
    assert tuple(found)[1:4] == expected[:3]
    assert (found["shift"], found.statistic) == (pytest.approx(expected[3]), pytest.approx(expected[4]))
    assert abs((found.break_date - START).days - 700) <= 3


def test_no_rows(spark):
    values = N.daily_values(daily_frame(spark, []))
    near = N.nearest_stations(values)
    assert near.count() == N.fill_gaps(values, near).count() == N.largest_shift(N.departures(values, near)).count() == 0


def test_two_full_blocks_are_compared_in_little_memory():
    """A decade of 512 stations holds 1.9 million changes, which must not become rows."""
    rng = np.random.default_rng(1)
    days = np.arange(1, 366)
    part = pd.DataFrame([
        {"station_name": f"s{i}", "year": year, "days": days, "changes": rng.normal(size=365), "block": i % 2, "first": 0, "second": 1}
        for i in range(512) for year in range(2010, 2020)
    ])
    tracemalloc.start()
    try:
        sums = N._pair_sums(part)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(sums) == 256 * 256 and (sums["n"] == 3650).all()
    assert peak < 50_000_000
