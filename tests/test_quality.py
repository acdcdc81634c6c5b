import datetime as dt

from pyspark.sql import functions as F

from helpers import daily_frame, day
from skyledger.operators import quality as Q


def test_duplicates_treat_null_dates_as_equal(spark):
    view = spark.createDataFrame([("A", day(1)), ("A", day(1)), ("A", None), ("A", None)], "station_name string, date date")
    row = Q.duplicate_observation_count(view).first()
    assert (row.n_rows, row.duplicate_rows) == (4, 2)


def test_gaps_and_calendar_coverage_agree(spark):
    days = [1, 2, 2, 5, 6, 10]
    daily = daily_frame(spark, [{"station_name": "A", "date": day(d)} for d in days] + [{"station_name": "B", "date": day(3)}])
    gaps = {r.station_name: r for r in Q.date_gap_summary(daily).collect()}
    assert (gaps["A"].max_gap_days, gaps["A"].gap_events, gaps["A"].missing_total_days) == (4, 2, 5)
    assert (gaps["B"].max_gap_days, gaps["B"].gap_events, gaps["B"].missing_total_days) == (None, 0, 0)
    cov = {r.station_name: r for r in Q.calendar_coverage(daily).collect()}
    a = cov["A"]
    assert (a.distinct_days, a.span_days, a.missing_days, a.longest_missing_run) == (5, 10, 5, 3)
    assert a.missing_days == gaps["A"].missing_total_days
    assert cov["B"].longest_missing_run == 0


def test_scorecard(spark):
    rows = [
        {"station_name": "A", "date": day(1), "temperature_mean": 1},
        {"station_name": "A", "date": day(1), "temperature_mean": 1},
        {"station_name": "A", "date": day(2), "temperature_mean": 1},
        {"station_name": "A", "date": day(2), "temperature_mean": 2},
        {"station_name": "A", "date": day(4)},
    ]
    r = Q.station_quality_scorecard(daily_frame(spark, rows)).first()
    assert (r.n_rows, r.distinct_days, r.duplicate_rows, r.conflicting_days, r.missing_days, r.empty_rows) == (5, 3, 2, 1, 1, 1)
    assert r.null_cell_pct == 100.0 * (5 * 12 - 4) / 60


def test_missing_rates_and_ranges(spark):
    view = spark.createDataFrame(
        [(1.0, 101.0, 790.0), (None, 50.0, None), (-60.0, None, 900.0)],
        "temperature_min double, humidity_max double, pressure_mean double",
    )
    rates = {r.column_name: r.missing_pct for r in Q.missing_value_rates(view, view.columns).collect()}
    assert rates["temperature_min"] == 100 / 3 and rates["pressure_mean"] == 100 / 3
    rep = {r.column_name: r for r in Q.range_violation_report(view, ["temperature_min", "humidity_max", "pressure_mean"]).collect()}
    assert (rep["temperature_min"].min_value, rep["temperature_min"].violations) == (-60.0, 1)
    assert rep["humidity_max"].violations == 1 and rep["pressure_mean"].violations == 1
