import math
import statistics

import pytest

from skyledger.operators import anomalies as A
from skyledger.plans import climate, ingest

FEATURES = ["precipitation_sum", "temperature_min_mean", "temperature_mean_mean", "temperature_max_mean"]


def months(spark, rows):
    """Monthly rows made up for the test: ``(station, year, month, four feature values)``."""
    schema = "station_name string, year bigint, month bigint, n_days_rows bigint, temperature_mean_coverage double, " + (
        ", ".join(f"{f} double" for f in FEATURES)
    )
    return spark.createDataFrame([(s, y, m, 30, 1.0, *map(float, v)) for s, y, m, v in rows], schema)


def test_stored_baseline_scores(spark):
    past = [("A", 2000 + i // 12, i % 12 + 1, (i % 7, i % 5, (i * i) % 11, 4)) for i in range(36)]
    new = [("A", 2003, 1, (3, 40, 5, 9)), ("A", 2003, 2, (0, 2, 1, 4)), ("B", 2003, 1, (1, 2, 3, 4))]
    cfg = A.AnomalyConfig(min_features=4)
    got = {
        (r.station_name, r.month): r
        for r in A.score_against(months(spark, new), A.fit_baseline(months(spark, past), cfg), cfg).collect()
    }
    expected = []
    for i, value in enumerate(new[0][3]):
        values = [row[3][i] for row in past]
        median = statistics.median(values)
        mad = cfg.mad_scale * statistics.median(abs(v - median) for v in values)
        if mad:  # the last feature never varies and gives no z
            expected.append(min(10.0, abs(value - median) / mad))
    row = got["A", 1]
    assert (row.baseline_months, row.n_features_used, row.is_anomaly) == (36, 3, True)
    assert math.isclose(row.anomaly_score, sum(expected) / 3)
    assert row.top_features[0].feature == "temperature_min_mean" and row.top_features[0].abs_z == 10
    assert not got["A", 2].is_anomaly
    unknown = got["B", 1]
    assert tuple(unknown)[3:] == (0, 0, None, None, False, [])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_year_is_scored(spark, tables_root, scale):
    folder = f"{tables_root}/{scale}"
    rows = climate.new_month_scores(spark, folder).collect()
    gates = climate.gates(spark, folder).collect()
    latest = {}
    for g in gates:
        latest[g.station_name] = max(latest.get(g.station_name, 0), g.year)
    assert sorted((r.station_name, r.year, r.month) for r in rows) == sorted(
        (g.station_name, g.year, g.month) for g in gates if g.is_evaluable and g.year == latest[g.station_name]
    )


def test_pressure_bound_review(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    rows = ingest.pressure_bound_review(spark, folder).collect()
    assert sum(r.n_rows for r in rows) == ingest.validated_rows(spark, folder).count()
    assert any(r.n_rows_relaxed > r.n_rows and r.lowest_pressure < 800 and r.n_days_regained for r in rows)
    assert all(r.n_rows_relaxed >= r.n_rows for r in rows)
    assert all(r.n_rows_relaxed == r.n_rows for r in rows if r.lowest_pressure is None or r.lowest_pressure >= 800)
