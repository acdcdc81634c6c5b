"""Jobs over the typed daily table and the monthly table: monthly statistics,
anomaly scoring, quality reports, trends and approximate summaries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators import anomalies as A
from skyledger.operators import extremes as E
from skyledger.operators import joint as J
from skyledger.operators import monthly as M
from skyledger.operators import quality as Q
from skyledger.operators import regimes as R
from skyledger.operators import trends as T
from skyledger.operators.baselines import running_baselines, yearly_sketches
from skyledger.operators.decomposition import seasonal_trend_decomposition
from skyledger.operators.extreme_values import return_levels, standardised_rain_index
from skyledger.operators.patterns import recurring_patterns
from skyledger.plans.jobs import anomaly_job, check_daily_invariants, monthly_job
from skyledger.schema import DAILY_COLUMNS, KEYS
from skyledger.session import run_folder, table_path
from skyledger.sources.tables import read_table, write_table


def daily_obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "daily_obs"), required=DAILY_COLUMNS)


def month_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "month_summaries"), required=KEYS)


# Monthly statistics from daily rows.

def monthly_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flat monthly table; return it with one struct per measure."""
    return M.nest_monthly(monthly_job(spark, daily_obs(spark, tables_dir), run_folder(spark, "monthly")))


def row_counts(spark, tables_dir):
    return M.monthly_row_counts(daily_obs(spark, tables_dir))


def measure_stats(spark, tables_dir):
    return M.monthly_measure_stats(daily_obs(spark, tables_dir))


def precipitation_stats(spark, tables_dir):
    return M.monthly_precipitation(daily_obs(spark, tables_dir))


def wind_direction_median(spark, tables_dir):
    return M.monthly_wind_direction_median(daily_obs(spark, tables_dir))


def valid_days(spark, tables_dir):
    return M.monthly_valid_days(daily_obs(spark, tables_dir))


def rainy_days(spark, tables_dir):
    return M.monthly_rainy_days(daily_obs(spark, tables_dir))


def coverage(spark, tables_dir):
    return M.monthly_coverage(daily_obs(spark, tables_dir))


# Anomaly scoring of the monthly table.

def _gated(spark, tables_dir, cfg=A.AnomalyConfig()):
    return A.gate_months(month_summaries(spark, tables_dir), cfg)


def availability(spark, tables_dir):
    return A.feature_availability(month_summaries(spark, tables_dir)).select(
        *KEYS, "n_features_present", "mean_coverage_core"
    )


def gates(spark, tables_dir):
    return _gated(spark, tables_dir).select(
        *KEYS, "n_days_rows", "n_features_present", "mean_coverage_core", "is_evaluable", "gate_reason"
    )


def gate_counts(spark, tables_dir):
    return A.gate_summary(_gated(spark, tables_dir))


def baselines(spark, tables_dir):
    return A.robust_station_baseline(month_summaries(spark, tables_dir))


def zscores(spark, tables_dir):
    return A.robust_zscores(month_summaries(spark, tables_dir))


def _scored(spark, tables_dir, cfg=A.AnomalyConfig()):
    return A.scored_months(month_summaries(spark, tables_dir), cfg)


def scores(spark, tables_dir):
    return _scored(spark, tables_dir).select(*KEYS, "n_features_used", "anomaly_score")


def thresholds(spark, tables_dir):
    return _scored(spark, tables_dir).groupBy("station_name").agg(
        F.any_value("threshold_p99").alias("threshold_p99")
    )


def flags(spark, tables_dir):
    return _scored(spark, tables_dir).select(*KEYS, "anomaly_score", "threshold_p99", "is_anomaly")


def top_features(spark, tables_dir):
    return _scored(spark, tables_dir).select(*KEYS, "top_features")


def anomaly_table(spark, tables_dir):
    """Score the monthly table, write the anomaly table, report the flag rate."""
    return anomaly_job(spark, month_summaries(spark, tables_dir), run_folder(spark, "anomalies"))


def flag_rates(spark, tables_dir):
    return A.anomaly_rates(A.build_anomalies(month_summaries(spark, tables_dir)))


def score_distribution(spark, tables_dir):
    return A.describe_scores(_scored(spark, tables_dir))


def seasonal_anomaly_table(spark, tables_dir):
    """Anomaly table with baselines and thresholds per station and calendar month."""
    cfg = replace(A.AnomalyConfig(), baseline_by=("station_name", "month"))
    return A.build_anomalies(month_summaries(spark, tables_dir), cfg)


def flagged_explanations(spark, tables_dir):
    """One row per flagged month and ranked contributing feature."""
    flagged = _scored(spark, tables_dir).where("is_anomaly")
    return flagged.select(
        *KEYS, "anomaly_score", "threshold_p99", F.posexplode("top_features").alias("_pos", "_f")
    ).select(
        *KEYS, "anomaly_score", "threshold_p99", (F.col("_pos") + 1).cast("int").alias("rank"),
        "_f.feature", "_f.abs_z", "_f.z", "_f.raw",
    )


def approximate_thresholds(spark, tables_dir):
    return T.approx_station_thresholds(_scored(spark, tables_dir))


def flagged_only(spark, tables_dir):
    """Flagged months in the nine columns analysts review."""
    return A.build_anomalies(month_summaries(spark, tables_dir)).where("is_anomaly").select(
        *KEYS, "anomaly_score", "threshold_p99", "is_anomaly", "n_features_used", "mean_coverage_core",
        "top_features",
    )


def daily_anomaly_table(spark, tables_dir):
    """Monthly build then anomaly build from daily rows, writing both tables."""
    monthly = monthly_job(spark, daily_obs(spark, tables_dir), run_folder(spark, "monthly"))
    return anomaly_job(spark, monthly, run_folder(spark, "anomalies"))


def seasonal_profiles(spark, tables_dir, feature: str = "temperature_mean_mean"):
    return T.seasonal_profile(_gated(spark, tables_dir).where("is_evaluable"), feature)


def trends(spark, tables_dir, feature: str = "temperature_mean_mean"):
    return T.long_term_trend(_gated(spark, tables_dir).where("is_evaluable"), feature)


def regional_series(spark, tables_dir, feature: str = "temperature_mean_mean"):
    """The region's monthly departures from normal."""
    return T.regional_series(_gated(spark, tables_dir).where("is_evaluable"), feature)


def new_month_scores(spark, tables_dir):
    """Each station's latest year, scored against a baseline fitted to the years before it.
    The baseline is written first and scores come from the stored values."""
    latest = F.max("year").over(Window.partitionBy("station_name"))
    monthly = month_summaries(spark, tables_dir).withColumn("_latest", latest)
    path = run_folder(spark, "baseline")
    write_table(A.fit_baseline(monthly.where("year < _latest").drop("_latest")), path, what="baseline")
    return A.score_against(monthly.where("year = _latest").drop("_latest"), spark.read.parquet(path))


def regimes(spark, tables_dir):
    """Evaluable months grouped into recurring weather regimes (k-means on standardised
    monthly features)."""
    return R.month_regimes(_gated(spark, tables_dir).where("is_evaluable"))


def drift(spark, tables_dir):
    """The strongest lasting shift of each station's monthly features over the years."""
    return R.climate_drift(_gated(spark, tables_dir).where("is_evaluable"))


# Extremes of the daily table.

def climate_indices(spark, tables_dir):
    return E.annual_climate_indices(daily_obs(spark, tables_dir))


def stuck_sensors(spark, tables_dir, min_days: int = 5):
    return E.stuck_sensor_runs(daily_obs(spark, tables_dir), min_days)


def heat_and_cold_spells(spark, tables_dir):
    return E.temperature_spells(daily_obs(spark, tables_dir))


# Quality reports and approximate summaries of the daily table.

def missingness_by_year(spark, tables_dir):
    return Q.missingness_by_station_year(daily_obs(spark, tables_dir))


def calendar_spans(spark, tables_dir):
    return Q.calendar_coverage(daily_obs(spark, tables_dir))


def scorecard(spark, tables_dir):
    return Q.station_quality_scorecard(daily_obs(spark, tables_dir))


def invariant_checks(spark, tables_dir):
    return check_daily_invariants(daily_obs(spark, tables_dir))


def approximate_distinct_days(spark, tables_dir):
    return T.approx_distinct_station_days(daily_obs(spark, tables_dir))


def approximate_percentiles(spark, tables_dir):
    return T.approx_station_percentiles(daily_obs(spark, tables_dir))


# What a month or a year means for its station.

def joint_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose combination of features is unusual though no single feature is."""
    evaluable = A.gate_months(month_summaries(spark, tables_dir)).where("is_evaluable")
    cfg, path = J.JointConfig(), run_folder(spark, "departures")
    write_table(J.departures_from_season(evaluable, cfg.features), path, what="departures")
    scores = spark.read.parquet(path)
    return J.joint_anomalies(scores, J.fit_joint_model(scores, cfg), cfg)


def rain_index(spark: SparkSession, tables_dir: str, n_months: int = 3) -> DataFrame:
    """How dry or wet each season was for its station and time of year."""
    return standardised_rain_index(month_summaries(spark, tables_dir), n_months)


def expected_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rain, heat and gusts to expect once in 10, 50 and 100 years."""
    return return_levels(month_summaries(spark, tables_dir))


def seasonal_trend_parts(spark: SparkSession, tables_dir: str, feature: str = "temperature_mean_mean") -> DataFrame:
    """Each station's monthly series as trend, season and remainder."""
    return seasonal_trend_decomposition(month_summaries(spark, tables_dir), feature)


def recurring_stretches(spark: SparkSession, tables_dir: str, measure: str = "temperature_mean", n_days: int = 14) -> DataFrame:
    """When each station came closest to repeating every two-week stretch of its weather."""
    return recurring_patterns(daily_obs(spark, tables_dir), measure, n_days)


def current_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's median and 99th percentile up to every year, from stored yearly sketches."""
    path = run_folder(spark, "yearly_sketches")
    sketches = yearly_sketches(daily_obs(spark, tables_dir))
    write_table(sketches, path, what="yearly sketches")
    return running_baselines(spark.read.schema(sketches.schema).parquet(path))
