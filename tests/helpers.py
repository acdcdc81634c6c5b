import datetime as dt

from skyledger.schema import DAILY_SCHEMA, MEASURES


def daily_frame(spark, rows):
    """Daily rows from dicts with ``station_name``, ``date`` and any measures."""
    out = []
    for r in rows:
        d = r["date"]
        vals = [d, d.year, d.month, d.day, r["station_name"]]
        for m in MEASURES:
            v = r.get(m)
            vals.append(None if v is None else (int(v) if m == "wind_direction_max" else float(v)))
        out.append(tuple(vals))
    return spark.createDataFrame(out, DAILY_SCHEMA)


def day(n, month=1, year=2020):
    return dt.date(year, month, n)


def assert_rows_close(got, expected, tol=1e-9):
    """Row-by-row equality of two DataFrames (sorted), doubles within ``tol``."""
    g = sorted(tuple(r) for r in got.collect())
    e = sorted(tuple(r) for r in expected.collect())
    assert len(g) == len(e)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
