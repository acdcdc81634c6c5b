"""Weather regimes and lasting climate shifts from the monthly table.

Regimes: station-months (evaluable, all chosen features present) are standardised
and grouped with Spark ML's k-means; the fit runs distributed over the rows, and only
the ``k`` centres come back to the driver.

Drift: per station and feature, monthly values are turned into anomalies against the
station's median for that calendar month, averaged per year, and every split year is
tested with a two-sample (Welch) statistic computed from running sums over the years;
the split with the largest statistic is reported, and flagged when it is large and
both sides hold enough years. Windows are partitioned by station and feature and hold
one row per year.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schema import KEYS

REGIME_FEATURES = (
    "temperature_mean_mean",
    "precipitation_sum",
    "humidity_mean_mean",
    "wind_speed_mean_mean",
    "solar_radiation_mean",
    "pressure_mean_mean",
)

DRIFT_FEATURES = (
    "temperature_mean_mean",
    "temperature_min_mean",
    "temperature_max_mean",
    "precipitation_sum",
    "humidity_mean_mean",
    "pressure_mean_mean",
)


@dataclass(frozen=True)
class RegimeConfig:
    k: int = 6
    features: tuple = REGIME_FEATURES
    seed: int = 17
    max_iter: int = 40


def month_regimes(evaluable: DataFrame, cfg: RegimeConfig = RegimeConfig()) -> DataFrame:
    """Assign every evaluable month with all regime features to one of ``k`` regimes.

    Columns: the month keys, ``regime`` (0..k-1) and ``distance`` (Euclidean distance to
    the regime centre in standardised units). Months missing a feature belong to no
    regime: both are null.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = [f for f in cfg.features if f in evaluable.columns]
    months = evaluable.select(*KEYS, *[F.col(f).cast("double").alias(f) for f in feats])
    rows = months.dropna(subset=feats)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="regime", k=cfg.k, seed=cfg.seed, maxIter=cfg.max_iter),
    ])
    model = pipeline.fit(rows)
    centres = model.stages[-1].clusterCenters()
    centre_table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    scored = model.transform(rows).withColumn("_xa", vector_to_array("_x"))
    centre = F.element_at(centre_table, F.col("regime") + 1)
    sq = F.aggregate(
        F.zip_with(F.col("_xa"), centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    placed = scored.select(*KEYS, F.col("regime").cast("int").alias("regime"), F.sqrt(sq).alias("distance"))
    incomplete = months.where(reduce(or_, [F.col(f).isNull() for f in feats]))
    return placed.union(
        incomplete.select(*KEYS, F.lit(None).cast("int").alias("regime"), F.lit(None).cast("double").alias("distance"))
    )


@dataclass(frozen=True)
class DriftConfig:
    features: tuple = DRIFT_FEATURES
    min_years: int = 5
    min_months_per_year: int = 6
    threshold: float = 4.0


def climate_drift(evaluable: DataFrame, cfg: DriftConfig = DriftConfig()) -> DataFrame:
    """The strongest lasting shift of each station's features over the years.

    Columns: ``station_name, feature, change_year`` (first year after the split),
    ``n_years_before, n_years_after, mean_before, mean_after, shift`` (difference of
    mean yearly anomalies), ``t_stat`` and ``is_drift``. Pairs with fewer than
    ``2 * min_years`` usable years are absent.
    """
    feats = [f for f in cfg.features if f in evaluable.columns]
    long = evaluable.select(
        *KEYS,
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in feats])),
    ).where(F.col("value").isNotNull())
    seasonal = Window.partitionBy("station_name", "feature", "month")
    anomalies = long.withColumn("anomaly", F.col("value") - F.median("value").over(seasonal))
    yearly = (
        anomalies.groupBy("station_name", "feature", "year")
        .agg(F.avg("anomaly").alias("a"), F.count(F.lit(1)).alias("n_months"))
        .where(F.col("n_months") >= cfg.min_months_per_year)
    )
    whole = Window.partitionBy("station_name", "feature")
    upto = whole.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = yearly.select(
        "station_name", "feature", "year",
        F.lead("year").over(whole.orderBy("year")).alias("next_year"),
        F.count(F.lit(1)).over(upto).alias("nb"),
        F.sum("a").over(upto).alias("sb"),
        F.sum(F.col("a") * F.col("a")).over(upto).alias("qb"),
        F.count(F.lit(1)).over(whole).alias("n"),
        F.sum("a").over(whole).alias("s"),
        F.sum(F.col("a") * F.col("a")).over(whole).alias("q"),
    )
    na, sa, qa = F.col("n") - F.col("nb"), F.col("s") - F.col("sb"), F.col("q") - F.col("qb")
    mb, ma = F.try_divide(F.col("sb"), F.col("nb")), F.try_divide(sa, na)
    vb = F.try_divide(F.col("qb") - F.col("nb") * mb * mb, F.col("nb") - 1)
    va = F.try_divide(qa - na * ma * ma, na - 1)
    se = F.sqrt(F.try_divide(F.greatest(vb, F.lit(0.0)), F.col("nb")) + F.try_divide(F.greatest(va, F.lit(0.0)), na))
    splits = sums.where((F.col("nb") >= cfg.min_years) & (na >= cfg.min_years)).select(
        "station_name", "feature",
        F.col("next_year").alias("change_year"),
        F.col("nb").alias("n_years_before"),
        na.alias("n_years_after"),
        mb.alias("mean_before"),
        ma.alias("mean_after"),
        (ma - mb).alias("shift"),
        F.when(se > 0, F.try_divide(ma - mb, se)).alias("t_stat"),
    )
    best = splits.groupBy("station_name", "feature").agg(
        F.max_by(
            F.struct(*[c for c in splits.columns if c not in ("station_name", "feature")]),
            F.struct(F.coalesce(F.abs("t_stat"), F.lit(-1.0)), -F.col("change_year")),
        ).alias("_b")
    )
    return best.select("station_name", "feature", "_b.*").withColumn(
        "is_drift", F.coalesce(F.abs("t_stat") >= cfg.threshold, F.lit(False))
    )
