import datetime as dt
import random

from helpers import daily_frame
from skyledger.operators.baselines import running_baselines, yearly_sketches


def fits(value, readings, q):
    """Whether the value is a reading of about the right rank."""
    ordered, n = sorted(readings), len(readings)
    ranks = [r for r, v in enumerate(ordered, 1) if v == value]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_years_added_one_by_one(spark, tmp_path):
    """Invented readings, repeated rows included. Each year is sketched alone and appended to the stored
    table; no step sees the rows of two years."""
    rng, rows = random.Random(3), []
    for year in (1999, 2001, 2002, 2003):
        for i in range(365):
            for s in "AB":
                rows.append({"station_name": s, "date": dt.date(year, 1, 1) + dt.timedelta(i), "precipitation": round(rng.gammavariate(0.3, 9), 1),
                             "wind_direction_max": rng.randrange(360) if (s, year) != ("B", 2001) else None})
    rows += rows[::3] * 4
    path = str(tmp_path / "sketches")
    for year in (2002, 1999, 2003, 2001):
        yearly_sketches(daily_frame(spark, [r for r in rows if r["date"].year == year])).write.mode("append").parquet(path)
    got = running_baselines(spark.read.parquet(path)).collect()
    assert len(got) == 15
    for r in got:
        known = [x[r.measure] for x in rows if x["station_name"] == r.station_name and x["date"].year <= r.year and x[r.measure] is not None]
        assert r.n_readings == len(known)
        assert fits(r.median, known, 0.5) and fits(r.p99, known, 0.99)


def test_no_rows(spark):
    assert running_baselines(yearly_sketches(daily_frame(spark, []))).count() == 0
