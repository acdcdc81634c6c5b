"""Robust anomaly scoring of station-months.

Months that pass the gate are scored against their station's own history: per core
feature, a robust z-score from the median and the scaled median absolute deviation,
clipped, averaged into a score, and compared with the station's 99th percentile.

Physical plan: the monthly table is filtered, exchanged once on the baseline key
(the station, or station and calendar month), and every window (medians, deviations,
threshold) runs on that one partitioning. A station's months are bounded by the
calendar (twelve per year), so no window group grows with the number of stations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.quantiles import exact_percentiles
from skyledger.schema import CORE_FEATURES, KEYS


@dataclass(frozen=True)
class AnomalyConfig:
    """Gate limits, robust-statistics constants and the feature list of the scoring."""

    min_days: int = 28
    min_features: int = 6
    min_coverage: float = 0.70
    mad_scale: float = 1.4826
    z_cap: float = 10.0
    quantile: float = 0.99
    top_k: int = 5
    features: tuple = field(default_factory=lambda: tuple(CORE_FEATURES))
    baseline_by: tuple = ("station_name",)


# Scores, thresholds and |z| equal to this many decimals count as equal, so last-bit
# floating-point noise (a threshold interpolated between equal scores, two features
# whose z-scores are equal in exact arithmetic) never decides a flag or a rank.
TIE_DECIMALS = 9

ANOMALY_COLUMNS = [
    "station_name", "year", "month", "anomaly_score", "threshold_p99", "is_anomaly",
    "n_days_rows", "n_features_present", "n_features_used", "mean_coverage_core",
    "gate_reason", "top_features",
]


def present_features(monthly: DataFrame, cfg: AnomalyConfig) -> list[tuple[str, str | None]]:
    """The configured features the table has, each with its coverage column if present.

    Fails when fewer than four features or no coverage column is present.
    """
    cols = set(monthly.columns)
    feats = [(f, cov if cov in cols else None) for f, cov in cfg.features if f in cols]
    if len(feats) < 4:
        raise ValueError(f"need at least 4 feature columns, found {[f for f, _ in feats]}")
    if not any(cov for _, cov in feats):
        raise ValueError("no coverage column present for the anomaly features")
    return feats


def _null_skipping_mean(cols: list[Column]) -> Column:
    """Mean of the non-null values, added in list order; null when all are null."""
    arr = F.filter(F.array(*[c.cast("double") for c in cols]), lambda x: x.isNotNull())
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


def feature_availability(monthly: DataFrame, cfg: AnomalyConfig = AnomalyConfig()) -> DataFrame:
    """Adds ``n_features_present`` and ``mean_coverage_core`` to every monthly row.

    Each feature brings its measure's coverage, so a measure with two features (rain
    total and rainy days) counts twice in the mean.
    """
    feats = present_features(monthly, cfg)
    present = F.size(F.filter(F.array(*[F.col(f).cast("double") for f, _ in feats]), lambda x: x.isNotNull()))
    coverage = _null_skipping_mean([F.col(cov) for _, cov in feats if cov])
    return monthly.withColumns(
        {"n_features_present": present.cast("bigint"), "mean_coverage_core": coverage}
    )


def gate_months(monthly: DataFrame, cfg: AnomalyConfig = AnomalyConfig()) -> DataFrame:
    """Adds ``gate_reason`` (first failing test, else ``OK``) and ``is_evaluable``.

    A null input fails its test.
    """
    avail = feature_availability(monthly, cfg)

    def ok(test: Column) -> Column:
        return F.coalesce(test, F.lit(False))

    reason = (
        F.when(~ok(F.col("n_days_rows") >= cfg.min_days), F.lit("LOW_DAYS"))
        .when(~ok(F.col("n_features_present") >= cfg.min_features), F.lit("FEW_FEATURES"))
        .when(~ok(F.col("mean_coverage_core") >= cfg.min_coverage), F.lit("LOW_COVERAGE"))
        .otherwise(F.lit("OK"))
    )
    return avail.withColumn("gate_reason", reason).withColumn("is_evaluable", F.col("gate_reason") == "OK")


def gate_summary(gated: DataFrame) -> DataFrame:
    """Number of months per gate outcome."""
    return gated.groupBy("gate_reason").agg(F.count(F.lit(1)).alias("n_months"))


def _baseline_window(cfg: AnomalyConfig) -> Window:
    return Window.partitionBy(*cfg.baseline_by)


def robust_columns(evaluable: DataFrame, cfg: AnomalyConfig = AnomalyConfig()) -> DataFrame:
    """Adds, per feature ``f``: ``f__median``, ``f__mad``, ``f__z`` and ``f__zc`` (clipped).

    The median and MAD pool every evaluable month of the baseline group; a zero MAD is
    treated as missing so constant features contribute no z-score.
    """
    feats = [f for f, _ in present_features(evaluable, cfg)]
    w = _baseline_window(cfg)
    df = evaluable.withColumns({f"{f}__median": F.median(F.col(f).cast("double")).over(w) for f in feats})
    df = df.withColumns(
        {
            f"{f}__mad": F.nullif(
                F.lit(cfg.mad_scale) * F.median(F.abs(F.col(f) - F.col(f"{f}__median"))).over(w),
                F.lit(0.0),
            )
            for f in feats
        }
    )
    return _with_zscores(df, feats, cfg)


def _with_zscores(df: DataFrame, feats: list[str], cfg: AnomalyConfig) -> DataFrame:
    """Adds ``f__z`` and ``f__zc`` (clipped) from each feature's ``f__median`` and ``f__mad``."""
    df = df.withColumns({f"{f}__z": (F.col(f) - F.col(f"{f}__median")) / F.col(f"{f}__mad") for f in feats})
    cap = F.lit(cfg.z_cap)
    return df.withColumns(
        {
            f"{f}__zc": F.when(F.col(f"{f}__z").isNotNull(), F.greatest(-cap, F.least(cap, F.col(f"{f}__z"))))
            for f in feats
        }
    )


def _with_scores(robust: DataFrame, cfg: AnomalyConfig) -> DataFrame:
    """Adds ``n_features_used``, ``anomaly_score`` and the ranked ``top_features`` array."""
    feats = [f for f, _ in present_features(robust, cfg)]
    zc = F.filter(F.array(*[F.col(f"{f}__zc") for f in feats]), lambda x: x.isNotNull())
    used = F.size(zc)
    score = F.when(used > 0, F.aggregate(zc, F.lit(0.0), lambda acc, x: acc + F.abs(x)) / used)
    df = robust.withColumns({"n_features_used": used.cast("bigint"), "anomaly_score": score})

    candidates = F.array(*[
        F.struct(
            (-F.round(F.abs(F.col(f"{f}__zc")), TIE_DECIMALS)).alias("neg_abs_z"),
            F.lit(i).alias("order"),
            F.lit(f).alias("feature"),
            F.abs(F.col(f"{f}__zc")).alias("abs_z"),
            F.col(f"{f}__zc").alias("z"),
            F.col(f).cast("double").alias("raw"),
        )
        for i, f in enumerate(feats)
    ])
    ranked = F.slice(F.array_sort(F.filter(candidates, lambda x: x.getField("z").isNotNull())), 1, cfg.top_k)
    top = F.transform(
        ranked,
        lambda x: F.struct(
            x.getField("feature").alias("feature"),
            x.getField("abs_z").alias("abs_z"),
            x.getField("z").alias("z"),
            x.getField("raw").alias("raw"),
        ),
    )
    return df.withColumn("top_features", top)


def score_columns(robust: DataFrame, cfg: AnomalyConfig = AnomalyConfig()) -> DataFrame:
    """Adds ``n_features_used``, ``anomaly_score``, ``threshold_p99``, ``is_anomaly`` and
    the ranked ``top_features`` array."""
    df = _with_scores(robust, cfg)
    df = df.withColumn(
        "threshold_p99", F.percentile(F.col("anomaly_score"), F.lit(cfg.quantile)).over(_baseline_window(cfg))
    )
    return df.withColumn(
        "is_anomaly",
        F.coalesce(
            F.round("anomaly_score", TIE_DECIMALS) >= F.round("threshold_p99", TIE_DECIMALS), F.lit(False)
        ),
    )


def top_features_json(top: Column) -> Column:
    """The ranked features as JSON text: a list of ``[feature, abs_z, z, raw]`` lists."""
    def one(x: Column) -> Column:
        return F.concat(
            F.lit('["'), x.getField("feature"), F.lit('",'),
            x.getField("abs_z").cast("string"), F.lit(","),
            x.getField("z").cast("string"), F.lit(","),
            F.coalesce(x.getField("raw").cast("string"), F.lit("null")), F.lit("]"),
        )

    return F.concat(F.lit("["), F.array_join(F.transform(top, one), ","), F.lit("]"))


def scored_months(monthly: DataFrame, cfg: AnomalyConfig = AnomalyConfig()) -> DataFrame:
    """Every evaluable month with all scoring columns (wide, one row per month)."""
    gated = gate_months(monthly, cfg)
    evaluable = gated.where(F.col("is_evaluable"))
    return score_columns(robust_columns(evaluable, cfg), cfg)


def build_anomalies(monthly: DataFrame, cfg: AnomalyConfig = AnomalyConfig()) -> DataFrame:
    """The anomaly table: every evaluable month, flagged or not, in 12 columns.

    ``monthly`` should be a stored or checkpointed table: on top of an unwritten monthly
    build, Spark merges both jobs' expressions and the plan can exhaust the driver's memory."""
    scored = scored_months(monthly, cfg)
    return scored.withColumn("top_features", top_features_json(F.col("top_features"))).select(*ANOMALY_COLUMNS)


def robust_station_baseline(monthly: DataFrame, cfg: AnomalyConfig = AnomalyConfig()) -> DataFrame:
    """One row per baseline group and feature: ``median`` and ``mad``."""
    feats = [f for f, _ in present_features(monthly, cfg)]
    robust = robust_columns(gate_months(monthly, cfg).where(F.col("is_evaluable")), cfg)
    per_group = robust.groupBy(*cfg.baseline_by).agg(
        *[F.any_value(f"{f}__median").alias(f"{f}__median") for f in feats],
        *[F.any_value(f"{f}__mad").alias(f"{f}__mad") for f in feats],
    )
    rows = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__median").alias("median"), F.col(f"{f}__mad").alias("mad"))
        for f in feats
    ])
    return per_group.select(*cfg.baseline_by, F.inline(rows))


def robust_zscores(monthly: DataFrame, cfg: AnomalyConfig = AnomalyConfig()) -> DataFrame:
    """One row per evaluable month and feature: value, z and clipped z."""
    feats = [f for f, _ in present_features(monthly, cfg)]
    robust = robust_columns(gate_months(monthly, cfg).where(F.col("is_evaluable")), cfg)
    rows = F.array(*[
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f).cast("double").alias("value"),
            F.col(f"{f}__z").alias("z"),
            F.col(f"{f}__zc").alias("z_clipped"),
        )
        for f in feats
    ])
    return robust.select(*KEYS, F.inline(rows))


def anomaly_rates(anomalies: DataFrame) -> DataFrame:
    """Share of evaluable months flagged, per station and overall (null station)."""
    return (
        anomalies.rollup("station_name")
        .agg(
            F.count(F.lit(1)).alias("n_months"),
            F.count_if(F.col("is_anomaly")).alias("n_flagged"),
        )
        .withColumn("pct_flagged", F.lit(100.0) * F.col("n_flagged") / F.col("n_months"))
    )


def describe_scores(scored: DataFrame, cfg: AnomalyConfig = AnomalyConfig()) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each feature's unclipped
    z-score and of the anomaly score, over all evaluable months."""
    feats = [f for f, _ in present_features(scored, cfg)]
    names = [f"{f}_z" for f in feats] + ["anomaly_score"]
    values = [F.col(f"{f}__z") for f in feats] + [F.col("anomaly_score")]
    long = scored.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("column"), v.alias("value")) for n, v in zip(names, values)]))
    )
    moments = long.groupBy("column").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_percentiles(long, ["column"], "value", [0.25, 0.5, 0.75]).drop("n")
    all_columns = long.sparkSession.createDataFrame([(n,) for n in names], "column string")
    return (
        all_columns.join(moments, "column", "left")
        .join(quartiles, "column", "left")
        .select(
            "column",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            "mean", "std", "min",
            F.col("p0").alias("p25"), F.col("p1").alias("p50"), F.col("p2").alias("p75"),
            "max",
        )
    )


def fit_baseline(monthly: DataFrame, cfg: AnomalyConfig = AnomalyConfig()) -> DataFrame:
    """What later months are measured with: one row per station with the median and MAD of
    every feature, ``threshold_p99`` and ``baseline_months``, the months behind them."""
    feats = [f for f, _ in present_features(monthly, cfg)]
    kept = [f"{f}__{part}" for f in feats for part in ("median", "mad")] + ["threshold_p99"]
    return scored_months(monthly, cfg).groupBy(*cfg.baseline_by).agg(
        *[F.any_value(c).alias(c) for c in kept], F.count(F.lit(1)).alias("baseline_months")
    )


def score_against(monthly: DataFrame, baseline: DataFrame, cfg: AnomalyConfig = AnomalyConfig()) -> DataFrame:
    """Evaluable months scored against a stored ``fit_baseline``, which they do not change.
    Stations that it lacks have no score and are never flagged."""
    feats = [f for f, _ in present_features(monthly, cfg)]
    known = gate_months(monthly, cfg).where("is_evaluable").join(baseline, list(cfg.baseline_by), "left")
    scored = _with_scores(_with_zscores(known, feats, cfg), cfg)
    return scored.select(
        *KEYS, F.coalesce("baseline_months", F.lit(0)).cast("bigint").alias("baseline_months"), "n_features_used",
        "anomaly_score", "threshold_p99",
        F.coalesce(F.col("anomaly_score") >= F.col("threshold_p99"), F.lit(False)).alias("is_anomaly"), "top_features",
    )
