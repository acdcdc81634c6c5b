import datetime as dt
import json
import os

import pytest
from pyspark.sql import SparkSession

from skyledger.session import ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("skyledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def tables_root():
    return os.environ["TEST_DATA_DIR"]


ARCHIVE_SCHEMA = "entry_id bigint, source_file string, entry_key string, entry_json string, landed_at timestamp"


def make_archive(spark, entries):
    """Archive rows from ``(entry_key, text_or_records)`` pairs; records are dumped as
    pretty-printed JSON, text is used as given."""
    rows = []
    for i, (key, value) in enumerate(entries):
        text = value if isinstance(value, str) else json.dumps(value, indent=2, ensure_ascii=False)
        rows.append((i, "delivery_000/meteo_test_station.json", key, text, dt.datetime(2025, 1, 1, 0, 0, i)))
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def record(**overrides):
    """A complete raw day record (values made up for the test); keyword overrides use the
    canonical names, and a value of ``...`` removes the key."""
    from skyledger.schema import RAW_FIELD_NAMES

    base = {
        "year": 2024, "month": 2, "day": 29, "station_name": "Alpha Ridge",
        "precipitation": 1.5, "temperature_min": -3.5, "temperature_mean": 0.5, "temperature_max": 4.0,
        "humidity_min": 40, "humidity_mean": 65, "humidity_max": 90,
        "wind_speed_mean": 8, "wind_speed_max": 31, "wind_direction_max": 270,
        "solar_radiation": 1200, "pressure_mean": 900.0,
    }
    base.update(overrides)
    by_name = {name: raw for raw, name in RAW_FIELD_NAMES.items()}
    return {by_name[k]: v for k, v in base.items() if v is not ...}
