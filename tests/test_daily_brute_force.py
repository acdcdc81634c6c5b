import datetime as dt
import json
import math
import re

import pytest

from skyledger.operators.daily import build_daily, rejected_raw_rows
from skyledger.schema import MEASURE_BOUNDS, MEASURES, RAW_MEASURE_KEYS
from skyledger.sources.archive import archive_records

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def to_float(v):
    if is_number(v):
        return None if math.isnan(v) else float(v)
    if isinstance(v, str):
        s = v.strip()
        return float(s) if DECIMAL.match(s) else None
    return None


def to_int(v):
    if is_number(v):
        return None if (math.isnan(v) or math.isinf(v)) else int(v)
    if isinstance(v, str):
        s = v.strip()
        return int(s) if INTEGER.match(s) else None
    return None


def daily_row(rec):
    """The daily row of one raw record by the table's rules, or None when it is dropped."""
    if not isinstance(rec, dict):
        return None
    y, m, d = (to_int(rec.get(k)) for k in ("anno", "mese", "giorno*"))
    try:
        date = dt.date(y, m, d)
    except (TypeError, ValueError, OverflowError):
        return None
    st = rec.get("stazione")
    if not isinstance(st, str) or not st.strip():
        return None
    values = {}
    for meas in MEASURES:
        raw = rec.get(RAW_MEASURE_KEYS[meas])
        values[meas] = to_int(raw) if meas == "wind_direction_max" else to_float(raw)
        lo, hi = MEASURE_BOUNDS[meas]
        v = values[meas]
        if v is not None and ((lo is not None and v < lo) or (hi is not None and v > hi)):
            return None
    if date.year < 1900:
        return None
    return (date, date.year, date.month, date.day, st.strip(), *[values[m] for m in MEASURES])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_build_matches_plain_python(spark, tables_root, scale):
    archive = spark.read.parquet(f"{tables_root}/{scale}/station_archive.parquet")
    expected, n_records = [], 0
    for entry in archive.select("entry_json").toLocalIterator():
        value = json.loads(entry.entry_json)
        if not isinstance(value, list):
            continue
        for rec in value:
            n_records += 1
            row = daily_row(rec)
            if row is not None:
                expected.append(row)
    records = archive_records(archive)
    got = [tuple(r) for r in build_daily(records).collect()]

    def key(row):
        return tuple((x is None, x if x is not None else 0) for x in row)

    assert sorted(got, key=key) == sorted(expected, key=key)
    assert rejected_raw_rows(records).count() == n_records - len(expected)


def _canon(v):
    """Parsed JSON with NaN made comparable."""
    if isinstance(v, float) and math.isnan(v):
        return "__nan__"
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canon(x) for x in v]
    return v


def test_flatten_matches_plain_python(spark, tables_root):
    from skyledger.sources.archive import flatten_archive

    archive = spark.read.parquet(f"{tables_root}/odd/station_archive.parquet")
    expected = {}
    for e in archive.select("entry_id", "entry_json").collect():
        value = json.loads(e.entry_json)
        if not isinstance(value, list):
            continue
        for i, rec in enumerate(value):
            st = rec.get("stazione") if isinstance(rec, dict) else None
            text = st if isinstance(st, str) or st is None else json.dumps(st)
            expected[(e.entry_id, i)] = (text, _canon(rec))
    got = {(r.entry_id, r.record_index): (r.station, _canon(json.loads(r.record)))
           for r in flatten_archive(archive).collect()}
    assert got.keys() == expected.keys()
    for k, (station, rec) in expected.items():
        assert got[k][0] == station, k
        assert got[k][1] == rec, k


def test_audit_view_matches_plain_python(spark, tables_root):
    from skyledger.operators.daily import audit_view

    archive = spark.read.parquet(f"{tables_root}/odd/station_archive.parquet")
    expected = {}
    for e in archive.select("entry_id", "entry_json").collect():
        value = json.loads(e.entry_json)
        if not isinstance(value, list):
            continue
        for i, rec in enumerate(value):
            rec = rec if isinstance(rec, dict) else {}
            y, m, d = (to_float(rec.get(k)) for k in ("anno", "mese", "giorno*"))
            date = None
            if all(x is not None and x == int(x) for x in (y, m, d)):
                try:
                    date = dt.date(int(y), int(m), int(d))
                except (ValueError, OverflowError):
                    date = None
            st = rec.get("stazione")
            if isinstance(st, str):
                st = st.strip() or None
            elif is_number(st):
                st = json.dumps(st)
            else:
                st = None
            measures = tuple(to_float(rec.get(RAW_MEASURE_KEYS[x])) for x in MEASURES)
            expected[(e.entry_id, i)] = (date, y, m, d, st, *measures)
    got = {(r.entry_id, r.record_index): tuple(r)[2:] for r in audit_view(archive_records(archive)).collect()}
    assert got == expected
