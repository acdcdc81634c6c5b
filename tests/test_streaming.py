import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F
from skyledger.operators.daily import build_daily
from skyledger.operators.quality import station_quality_scorecard
from skyledger.schema import DAILY_SCHEMA, MEASURES
from skyledger.sources.archive import archive_records
from skyledger.sources.payloads import new_archive_entries
from skyledger.streaming import jobs as S


def land_in_batches(df, folder, order_col, n):
    """Write ``df`` as ``n`` files ordered by ``order_col``, one after another, so a file
    stream sees them arrive in that order."""
    ranked = df.withColumn("_r", F.percent_rank().over(Window.orderBy(order_col)))
    for i in range(n):
        part = ranked.where((F.col("_r") >= i / n) & ((F.col("_r") < (i + 1) / n) | F.lit(i == n - 1))).drop("_r")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
        time.sleep(1.1)
    return [os.path.join(folder, f"part{i}") for i in range(n)]


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def flat_landing(spark, folders, landing):
    """Move the batch folders' parquet files into one landing folder, oldest first."""
    os.makedirs(landing, exist_ok=True)
    for i, f in enumerate(folders):
        for name in sorted(os.listdir(f)):
            if name.endswith(".parquet"):
                os.link(os.path.join(f, name), os.path.join(landing, f"b{i}-{name}"))
                os.utime(os.path.join(landing, f"b{i}-{name}"), (1_700_000_000 + i, 1_700_000_000 + i))


def test_archive_stream_equals_batch_build_across_restarts(spark, tables_root, tmp_path):
    archive = spark.read.parquet(f"{tables_root}/sf0.001/station_archive.parquet")
    parts = land_in_batches(archive, str(tmp_path / "staged"), "landed_at", 3)
    landing = str(tmp_path / "landing")
    flat_landing(spark, parts[:2], landing)
    out, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt")
    S.stream_archive_to_daily(spark, landing, out, ckpt, max_files_per_trigger=1)
    flat_landing(spark, parts[2:], landing + "_later")
    for name in os.listdir(landing + "_later"):
        os.link(os.path.join(landing + "_later", name), os.path.join(landing, name))
    got = S.stream_archive_to_daily(spark, landing, out, ckpt, max_files_per_trigger=1)
    again = S.stream_archive_to_daily(spark, landing, out, ckpt)
    expected = build_daily(archive_records(archive))
    assert sorted_rows(got) == sorted_rows(expected)
    assert sorted_rows(again) == sorted_rows(expected)


def long_record(spark):
    """One day of every month of more than a century."""
    days = spark.sql("select explode(sequence(date'1900-01-15', date'2024-12-15', interval 1 month)) as date")
    return days.select(
        "date", *[getattr(F, p)("date").cast("bigint").alias(p) for p in ("year", "month", "day")],
        F.lit("Alpha Ridge").alias("station_name"), *[F.month("date").cast(DAILY_SCHEMA[m].dataType).alias(m) for m in MEASURES],
    )


def test_payload_stream_equals_batch_merge(spark, tables_root, tmp_path):
    payloads = spark.read.parquet(f"{tables_root}/sf0.01/csv_payloads.parquet")
    archive = spark.read.parquet(f"{tables_root}/sf0.01/station_archive.parquet")
    parts = land_in_batches(payloads, str(tmp_path / "staged"), "fetched_at", 3)
    landing = str(tmp_path / "landing")
    flat_landing(spark, parts, landing)
    got = S.stream_payload_merge(spark, landing, archive, str(tmp_path / "p"), str(tmp_path / "pc"), max_files_per_trigger=1)
    expected = new_archive_entries(payloads, archive).select("station", "year", "source_file", "n_records")
    assert sorted_rows(got) == sorted_rows(expected)
