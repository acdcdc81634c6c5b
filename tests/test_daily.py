import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from conftest import make_archive, record
from skyledger.operators import daily as D
from skyledger.sources.archive import archive_records, flatten_archive


def records_of(spark, recs, extra=()):
    return archive_records(make_archive(spark, [("2024", recs), *extra]))


def test_readme_example_record(spark):
    raw = """[
      {"anno": 2024, "mese": 2.0, "giorno*": "29", "stazione": "Alpha Ridge",
       "Pioggia mm": "-", "Temp. min °C": -3.5, "Temp. med °C": "0.5", "Temp. max °C": 4.0,
       "Umidita' min %": 40, "Umidita' med %": 65, "Umidita' max %": 90,
       "Vento med km/h": 8, "Vento max km/h": 31, "Dir. V. max °N": 270.0,
       "Radiaz. KJ/m2": NaN, "Press. med hPa": 826.25}
    ]"""
    recs = archive_records(make_archive(spark, [("2024", raw), ("note", '"not a list, so it is skipped"')]))
    rows = D.build_daily(recs).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.date == dt.date(2024, 2, 29) and (r.year, r.month, r.day) == (2024, 2, 29)
    assert r.precipitation is None and r.solar_radiation is None
    assert r.wind_direction_max == 270 and r.temperature_mean == 0.5 and r.pressure_mean == 826.25


def test_float_coercion(spark):
    # made-up raw values covering sentinels, junk and accepted spellings
    values = ["-", "", None, "abc", "12,5", "1d", "nan", " 12.5 ", "1e2", "+9.5", "1.250e+01", 7]
    recs = records_of(spark, [record(precipitation=v) for v in values])
    got = [r.precipitation for r in D.coerce_measures(recs).orderBy("record_index").collect()]
    assert got == [None, None, None, None, None, None, None, 12.5, 100.0, 9.5, 12.5, 7.0]


def test_nan_number_is_missing(spark):
    raw = '[{"Pioggia mm": NaN, "Dir. V. max °N": NaN}]'
    recs = archive_records(make_archive(spark, [("2024", raw)]))
    row = D.coerce_measures(recs).first()
    assert row.precipitation is None
    assert D.coerce_integer_fields(recs).first().wind_direction_max is None


def test_integer_coercion(spark):
    values = [270.9, "270", "270.0", -0.5, " 29 ", "total", True]
    recs = records_of(spark, [record(wind_direction_max=v) for v in values])
    got = [r.wind_direction_max for r in D.coerce_integer_fields(recs).orderBy("record_index").collect()]
    assert got == [270, 270, None, 0, 29, None, None]


def test_dates(spark):
    recs = records_of(spark, [
        record(year=2024, month=2, day=29),
        record(year=2023, month=2, day=29),
        record(day="total"),
        record(month=None),
        record(year=1899, month=1, day=1),
    ])
    got = {r.record_index: r.date for r in D.derive_observation_date(recs).collect()}
    assert got == {0: dt.date(2024, 2, 29), 4: dt.date(1899, 1, 1)}


def test_station_names(spark):
    recs = records_of(spark, [
        record(station_name=" Alpha "),
        record(station_name="  "),
        record(station_name=None),
        record(station_name=7),
        record(station_name=" Borgo X\t"),
        record(station_name=...),
    ])
    got = {r.record_index: r.station_name for r in D.clean_station_names(recs).collect()}
    assert got == {0: "Alpha", 4: "Borgo X"}


def test_bounds(spark):
    kept = [
        record(pressure_mean=800), record(pressure_mean=1050), record(wind_direction_max=360),
        record(**{m: None for m in ("precipitation", "temperature_min", "temperature_mean", "temperature_max",
                                     "humidity_min", "humidity_mean", "humidity_max", "wind_speed_mean",
                                     "wind_speed_max", "wind_direction_max", "solar_radiation", "pressure_mean")}),
        record(temperature_min=10, temperature_max=5),
    ]
    dropped = [record(pressure_mean=799.9), record(precipitation=-0.1), record(humidity_max=101),
               record(year=1899, month=1, day=1)]
    recs = records_of(spark, kept + dropped)
    daily = D.validate_daily_rows(recs)
    assert sorted(r.record_index for r in daily.collect()) == list(range(len(kept)))
    reasons = {r.record_index: r.reasons for r in D.rejected_raw_rows(recs).collect()}
    assert reasons == {5: ["pressure_mean"], 6: ["precipitation"], 7: ["humidity_max"], 8: ["year"]}


def test_accepted_plus_rejected_is_everything(spark):
    recs = records_of(spark, [record(), record(day="total"), record(station_name=None, humidity_mean=120),
                              record(), record(temperature_mean="n.d.")])
    acc = {(r.entry_id, r.record_index) for r in D.validate_daily_rows(recs).collect()}
    rej = {(r.entry_id, r.record_index) for r in D.rejected_raw_rows(recs).collect()}
    assert not acc & rej
    assert len(acc | rej) == recs.count() == 5
    multi = {r.record_index: r.reasons for r in D.rejected_raw_rows(recs).collect()}
    assert multi[2] == ["station_name", "humidity_mean"]


def test_flatten_keeps_positions_and_skips_non_lists(spark):
    recs = [record(), record(station_name=7), record(station_name=...)]
    arch = make_archive(spark, [("2024", recs), ("note", {"fetched": "web form"}), ("x", '"text"'), ("y", "null")])
    rows = flatten_archive(arch).orderBy("record_index").collect()
    assert [r.record_index for r in rows] == [0, 1, 2]
    assert [r.station for r in rows] == ["Alpha Ridge", "7", None]
    assert json.loads(rows[0].record) == recs[0]


def test_flatten_writes_nan_bare(spark):
    raw = '[{"Pioggia mm": NaN, "stazione": "A"}]'
    row = flatten_archive(make_archive(spark, [("2024", raw)])).first()
    parsed = json.loads(row.record)
    assert math.isnan(parsed["Pioggia mm"]) and parsed["stazione"] == "A"


def test_invalid_json_stops_the_job(spark):
    arch = make_archive(spark, [("2024", [record()]), ("2023", '[{"anno": 2023,')])
    with pytest.raises(Exception, match="not valid JSON"):
        flatten_archive(arch).collect()


def test_rename_keeps_text(spark):
    raw = '[{"anno": 2024, "mese": 2.0, "Dir. V. max °N": 270.0, "Radiaz. KJ/m2": NaN, "Pioggia mm": "-", "Unnamed: 14": 1}]'
    row = D.rename_raw_fields(archive_records(make_archive(spark, [("2024", raw)]))).first()
    assert (row.year, row.month, row.wind_direction_max, row.solar_radiation, row.precipitation) == (
        "2024", "2.0", "270.0", "NaN", "-")
    assert row.day is None and "Unnamed: 14" not in row.asDict()


def test_audit_view_is_lenient(spark):
    recs = records_of(spark, [record(wind_direction_max="270.0", station_name=7), record(day="total")])
    rows = {r.record_index: r for r in D.audit_view(recs).collect()}
    assert rows[0].wind_direction_max == 270.0 and rows[0].station_name == "7"
    assert rows[1].date is None and rows[1].day is None


def test_dedupe_keeps_first_in_archive_order(spark):
    recs = records_of(spark, [record(temperature_mean=1.0), record(temperature_mean=2.0), record(day=1, temperature_mean=3.0)])
    validated = D.validate_daily_rows(recs)
    rows = D.dedupe_daily(validated).orderBy("date").collect()
    assert [(r.day, r.temperature_mean) for r in rows] == [(1, 3.0), (29, 1.0)]
    conflicts = D.duplicate_conflicts(D.build_daily(recs)).collect()
    assert [(c.n_rows, c.n_versions, c.conflicting) for c in conflicts] == [(2, 2, True)]


def test_rule_violation_rates_in_one_pass(spark):
    from skyledger.operators.quality import rule_violation_rates
    from skyledger.schema import MEASURES

    recs = records_of(spark, [record(), record(day="total"), record(station_name=None, humidity_mean=120),
                              record(), record(temperature_mean="n.d.")])
    rules = ["date", "station_name", "year", *MEASURES]
    out = {r.rule: (r.n_records, r.pct_records) for r in rule_violation_rates(D.record_reasons(recs), rules).collect()}
    assert len(out) == 16
    assert out["date"] == (1, 20.0) and out["station_name"] == (1, 20.0) and out["humidity_mean"] == (1, 20.0)
    assert out["any"] == (2, 40.0) and out["pressure_mean"] == (0, 0.0)
