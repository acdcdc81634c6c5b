import pytest
from pyspark.sql import functions as F
from skyledger.operators import anomalies as A
from skyledger.operators import quality as Q


@pytest.fixture(scope="module")
def tables(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    return {
        "daily": spark.read.parquet(f"{folder}/daily_obs.parquet"),
        "months": spark.read.parquet(f"{folder}/month_summaries.parquet"),
    }


def test_scores_are_bounded_and_every_scored_station_flags(tables):
    scored = A.scored_months(tables["months"])
    assert scored.where("anomaly_score < 0 OR anomaly_score > 10").count() == 0
    per_station = scored.groupBy("station_name").agg(
        F.count("anomaly_score").alias("scored"), F.count_if("is_anomaly").alias("flagged"))
    assert per_station.where("scored > 0 AND flagged = 0").count() == 0


def test_gap_totals_equal_calendar_holes(tables):
    gaps = Q.date_gap_summary(tables["daily"]).select("station_name", "missing_total_days")
    cal = Q.calendar_coverage(tables["daily"]).select("station_name", "missing_days")
    joined = gaps.join(cal, "station_name")
    assert joined.count() == cal.count()
    assert joined.where("missing_total_days != missing_days").count() == 0
