import json
import random

import pytest

from conftest import make_archive
from skyledger.sources.archive import flatten_archive
from skyledger.sources.station_files import read_archive_files


def test_a_repeated_key_keeps_its_record_and_last_value(spark):
    archive = make_archive(spark, [("2020", '[{"anno": 1, "anno": 2020, "stazione": "A"}, {"stazione": "B"}]'), ("note", '"text"'), ("x", '{"a": [1]}')])
    rows = sorted(flatten_archive(archive).collect(), key=lambda r: r.record_index)
    assert [r.station for r in rows] == ["A", "B"] and json.loads(rows[0].record)["anno"] == 2020


@pytest.mark.parametrize("text", ['[{"a": 1}][{"a": 2}]', '[{"a": 1}] xx]', '[{"a": 1}], [2]', '1, "w": 2', "[1, 2", ""])
def test_text_that_is_not_one_json_value_stops_the_job(spark, text):
    with pytest.raises(Exception, match="not valid JSON"):
        flatten_archive(make_archive(spark, [("2020", text)])).collect()


def test_every_entry_of_many_files_is_read_once(spark, tmp_path):
    """120 made-up station files of ten years with random values."""
    rng = random.Random(1)
    for i in range(120):
        years = {str(2000 + y): [{"stazione": f"S{i}", "Pioggia mm": rng.random(), "giorno*": d} for d in range(40)] for y in range(10)}
        (tmp_path / f"meteo_s{i}.json").write_text(json.dumps(years))
    rows = read_archive_files(spark, str(tmp_path)).collect()
    assert len(rows) == len({r.entry_id for r in rows}) == 1200
    by_file = {}
    for r in sorted(rows, key=lambda r: r.entry_id):
        by_file.setdefault(r.source_file, []).append(r.entry_key)
    assert all(keys == [str(2000 + y) for y in range(10)] for keys in by_file.values()) and len(by_file) == 120
