import os

import pytest

from skyledger.plans import climate, streams
from skyledger.streaming.jobs import stream_payload_merge

SCHEMA = "payload_id bigint, station string, year bigint, month bigint, fetched_at timestamp, href string"


@pytest.fixture
def folder_tables(spark, tables_root, tmp_path):
    """The given tables, each stored as a folder of part files."""
    for name in ("station_archive", "csv_payloads", "daily_obs"):
        table = spark.read.parquet(os.path.join(tables_root, "sf0.001", f"{name}.parquet"))
        table.repartition(3).write.parquet(f"{tmp_path}/tables/{name}.parquet")
    return f"{tmp_path}/tables"


@pytest.mark.parametrize("job", [
    streams.archive_to_daily_stream, streams.monthly_rollup_stream, streams.payload_merge_stream, streams.quality_counters_stream,
])
def test_streams_read_folders_and_resume(spark, tables_root, folder_tables, tmp_path, job):
    expected = job(spark, os.path.join(tables_root, "sf0.001"))
    assert expected.count() > 0
    for _ in range(2):  # the second run finds nothing new
        got = job(spark, folder_tables, f"{tmp_path}/out")
        assert got.count() == expected.count()
    if job is streams.monthly_rollup_stream:
        assert got.count() == climate.monthly_table(spark, folder_tables).count()


def test_stations_that_share_a_file_name_both_stay(spark, tmp_path):
    """Two made-up stations whose names differ in case only, in two batches."""
    href = "data:text/csv;charset=utf-8,mese;giorno*;Pioggia mm%0A1;1;2.5"
    archive = spark.createDataFrame([], "entry_id bigint, source_file string, entry_key string, entry_json string, landed_at timestamp")
    for i, station in enumerate(("Borgo X", "BORGO X")):
        rows = spark.createDataFrame([(i, station, 2020, None, None, href)], SCHEMA).selectExpr(
            "payload_id", "station", "year", "month", "timestamp'2024-01-01' AS fetched_at", "href"
        )
        rows.write.mode("append").parquet(f"{tmp_path}/in")
        got = stream_payload_merge(spark, f"{tmp_path}/in", archive, f"{tmp_path}/out", f"{tmp_path}/out/checkpoint")
    assert sorted(r.station for r in got.collect()) == ["BORGO X", "Borgo X"]
