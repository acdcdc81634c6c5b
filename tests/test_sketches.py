"""Approximate figures stay within their stated error of the exact ones."""

from bisect import bisect_left, bisect_right

from skyledger.operators import trends as T

DAYS = 4000


def by_station(rows, column):
    found = {}
    for r in rows:
        if r[column] is not None:
            found.setdefault(r.station_name, []).append(r[column])
    return {k: sorted(v) for k, v in found.items()}


def assert_near_rank(values, got, q, accuracy=10000):
    """``got`` is an observed value within ``n / accuracy`` ranks (at least one) of ``q``."""
    first, last = bisect_left(values, got) + 1, bisect_right(values, got)
    slack = max(1.0, len(values) / accuracy)
    assert first <= last and first - slack <= q * len(values) <= last + slack


def test_distinct_days(spark):
    days = spark.range(3 * DAYS).selectExpr(
        "IF(id % 4 = 0, 'Alpha', 'Beta') AS station_name", f"date_add(DATE'1990-01-01', CAST(id % {DAYS} AS INT)) AS date"
    )
    exact = {k: len(set(v)) for k, v in by_station(days.collect(), "date").items()}
    got = {r.station_name: r.approx_days for r in T.approx_distinct_station_days(days).collect()}
    assert set(got) == set(exact)
    for station, n in exact.items():
        assert abs(got[station] - n) <= 0.04 * n  # four standard errors


def test_station_percentiles(spark):
    rows = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 'Alpha', 'Beta') AS station_name", "IF(id % 11 = 0, NULL, id * 7919 % 10007 / 100D) AS temperature_mean"
    )
    exact = by_station(rows.collect(), "temperature_mean")
    got = T.approx_station_percentiles(rows).collect()
    assert {r.station_name for r in got} == set(exact) and len(got) == 2
    for r in got:
        for value, q in ((r.p05, 0.05), (r.p50, 0.5), (r.p95, 0.95)):
            assert_near_rank(exact[r.station_name], value, q)


def test_station_thresholds(spark):
    rows = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 'Alpha', 'Beta') AS station_name", "id * 7919 % 10007 / 1000D AS anomaly_score"
    )
    exact = by_station(rows.collect(), "anomaly_score")
    got = {r.station_name: r.threshold_p99 for r in T.approx_station_thresholds(rows).collect()}
    assert set(got) == set(exact)
    for station, value in got.items():
        assert_near_rank(exact[station], value, 0.99)
