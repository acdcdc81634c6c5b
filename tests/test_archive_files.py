import os

import pytest

from skyledger.operators.daily import build_daily
from skyledger.sources.archive import archive_records
from skyledger.sources.payloads import pending_fetch_years
from skyledger.sources.station_files import read_archive_files


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


# made-up station files in the archive's on-disk layout
STATION_A = """{
  "2023": [
    {"mese": 1, "giorno*": "1", "Pioggia mm": NaN, "Temp. med °C": "2.5", "anno": 2023, "stazione": "Ponte Scòulnabe"},
    {"mese": 1, "giorno*": "2", "Pioggia mm": 1.0, "Temp. med °C": 270.0, "anno": 2023, "stazione": "Ponte Scòulnabe"}
  ],
  "note": "daily values",
  "2024": [
    {"mese": 2, "giorno*": 29, "Pioggia mm": "-", "anno": 2024, "stazione": "Ponte Scòulnabe"}
  ]
}"""
STATION_B = """{"2020": [{"mese": 3, "giorno*": 1, "anno": 2020, "stazione": "Borgo X", "Press. med hPa": 700}]}"""


def test_files_become_entries_and_daily_rows(spark, tmp_path):
    folder = str(tmp_path / "raw")
    write(f"{folder}/d0/meteo_ponte_scòulnabe.json", STATION_A)
    write(f"{folder}/d0/meteo_borgo_x.json", STATION_B)
    write(f"{folder}/d0/readme.txt", "not an archive")
    entries = read_archive_files(spark, folder)
    rows = sorted(entries.collect(), key=lambda r: r.entry_id)
    assert [r.entry_key for r in rows if "scòulnabe" in r.source_file] == ["2023", "note", "2024"]
    ids = [r.entry_id for r in rows]
    assert len(set(ids)) == 4
    daily = build_daily(archive_records(entries)).collect()
    got = sorted((r.station_name, str(r.date), r.precipitation, r.temperature_mean) for r in daily)
    # temperature 270.0 breaks the bound and drops its row; pressure 700 drops Borgo X
    assert got == [("Ponte Scòulnabe", "2023-01-01", None, 2.5), ("Ponte Scòulnabe", "2024-02-29", None, None)]
    options = spark.createDataFrame([("Ponte Scòulnabe", "2023", True), ("Ponte Scòulnabe", "2022", True)],
                                    "station string, year_text string, enabled boolean")
    assert [tuple(r) for r in pending_fetch_years(options, entries).collect()] == [("Ponte Scòulnabe", 2022)]


def test_a_file_that_is_not_an_object_stops_the_job(spark, tmp_path):
    folder = str(tmp_path / "bad")
    write(f"{folder}/meteo_a.json", "[1, 2")
    with pytest.raises(Exception, match="not a JSON object"):
        read_archive_files(spark, folder).collect()


def test_daily_job_from_files(spark, tmp_path):
    from skyledger.plans.ingest import daily_table_from_files

    folder = str(tmp_path / "raw2")
    write(f"{folder}/meteo_ponte_scòulnabe.json", STATION_A)
    assert daily_table_from_files(spark, folder).count() == 2
