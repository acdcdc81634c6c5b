import datetime as dt

from conftest import ARCHIVE_SCHEMA, record
from helpers import daily_frame, day
from pyspark.sql import functions as F

from skyledger.operators.history import archive_readings, known_at, merge_readings, payload_readings, reading_history
from skyledger.operators.vocabulary import station_vocabulary
from skyledger.sources.archive import archive_records
from skyledger.sources.payloads import combine_payload_batches, decode_payloads


def at(hour):
    return dt.datetime(2025, 1, 1, hour)


def delivered(spark, entries):
    """The log of made-up archive entries ``(entry_id, hour, [rain or None, ...])``."""
    import json

    rows = [(i, "f", "2024", json.dumps([record(precipitation=v) for v in rain]), at(hour)) for i, hour, rain in entries]
    archive = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    return archive_readings(archive_records(archive), archive)


def versions(log):
    return [(r.version, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.precipitation) for r in reading_history(log).orderBy("version").collect()]


ENTRIES = [(1, 1, [1.0]), (2, 3, [1.0]), (5, 5, [2.0, 9.0]), (4, 5, [None, 3.0]), (6, 7, [2.0]), (7, 8, [-1.0]), (8, 9, [1.0])]


def test_versions_whatever_the_order_of_deliveries(spark):
    """Equal deliveries are one version; at one instant the lowest entry counts; a record
    that breaks a rule is no delivery."""
    expected = [(1, 1, 5, 1.0), (2, 5, 7, None), (3, 7, 9, 2.0), (4, 9, None, 1.0)]
    log = delivered(spark, ENTRIES)
    assert versions(log) == expected
    late = merge_readings(delivered(spark, ENTRIES[3:]), delivered(spark, ENTRIES[:3]))
    assert versions(late) == expected and versions(merge_readings(late, log)) == expected
    history = reading_history(log)
    known = {h: [r.precipitation for r in known_at(history, F.lit(at(h))).collect()] for h in (0, 1, 4, 5, 8, 23)}
    assert known == {0: [], 1: [1.0], 4: [1.0], 5: [None], 8: [2.0], 23: [1.0]}


def test_fetched_lines_come_after_the_archive(spark):
    """Two made-up downloads of the same day, one at the instant of an archive entry."""
    href = "data:text/csv;charset=utf-8,mese;giorno*;Pioggia mm%0A2;29;{}"
    rows = [(1, "Alpha Ridge", 2024, None, at(1), href.format("7,5")), (2, "Alpha Ridge", 2024, None, at(2), href.format("8,5"))]
    payloads = spark.createDataFrame(rows, "payload_id long, station string, year long, month long, fetched_at timestamp, href string")
    fetched = payload_readings(combine_payload_batches(decode_payloads(payloads)), payloads)
    assert [v[1:3] for v in versions(fetched)] in ([(1, 2)] + [(2, None)], [(1, None)])
    merged = versions(merge_readings(fetched, delivered(spark, [(9, 1, [1.0])])))
    assert merged[0][1] == 1 and merged[0][3] == 1.0


def test_spellings_of_one_station(spark):
    """Names made up for the test: composed and decomposed accents, case, odd spaces."""
    names = ["Pian è", "PIAN È", " pian 　è ", "Pian e", "Forca", "Lago", "lago"]
    rows = [{"station_name": n, "date": day(d)} for n, days in zip(names, [(1, 2, 3, 3), (3, 4), (5,), (1,), (1, 1), (7,), (8,)]) for d in days]
    got = {r.station_name: tuple(r)[1:] for r in station_vocabulary(daily_frame(spark, rows)).collect()}
    assert got == {
        names[0]: (names[0], 4, 1), names[1]: (names[0], 2, 1), names[2]: (names[0], 1, 0), "Pian e": ("Pian e", 1, 0),
        "Forca": ("Forca", 2, 0), "Lago": ("Lago", 1, 0), "lago": ("Lago", 1, 0),
    }
    assert station_vocabulary(daily_frame(spark, [])).count() == 0
