"""Months whose combination of features is unusual though no single feature is.

A warm month is ordinary and so is a wet one, but a station may never be both. The model
is the centre and covariance of all features together, learnt from every station's months
without labels. It is fitted to the most regular three quarters of them, so the months it
is meant to find can't bend it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.distributions import chi_square_median, chi_square_tail
from skyledger.schema import CORE_FEATURES, KEYS


@dataclass(frozen=True)
class JointConfig:
    features: tuple = field(default_factory=lambda: tuple(f for f, _ in CORE_FEATURES))
    share: float = 0.75  # of the months, to which the model is fitted
    rounds: int = 8
    ordinary: float = 3.0  # largest |z| of a feature that counts as ordinary
    chance: float = 0.001  # months as far out as this are flagged


@dataclass(frozen=True)
class JointModel:
    features: tuple
    centre: np.ndarray
    covariance: np.ndarray


def departures_from_season(evaluable: DataFrame, features: tuple) -> DataFrame:
    """Every feature as a robust z-score: its distance from the station's median for that
    month of the year, in units of the station's median distance. Constant features are null."""
    season, station = Window.partitionBy("station_name", "month"), Window.partitionBy("station_name")
    from_median = {f: F.col(f).cast("double") - F.median(F.col(f).cast("double")).over(season) for f in features}
    df = evaluable.select(*KEYS, *(c.alias(f) for f, c in from_median.items()))
    scale = {f: F.nullif(1.4826 * F.median(F.abs(f)).over(station), F.lit(0.0)) for f in features}
    return df.select(*KEYS, *((F.col(f) / c).alias(f) for f, c in scale.items()))


def _distance(features: tuple, centre: np.ndarray, inverse: np.ndarray) -> Column:
    """Squared Mahalanobis distance as a column expression."""
    off = [F.col(f) - float(c) for f, c in zip(features, centre)]
    terms = [float(inverse[i, j] * (1 if i == j else 2)) * off[i] * off[j] for i in range(len(off)) for j in range(i, len(off))]
    return sum(terms[1:], terms[0])


def fit_joint_model(scores: DataFrame, cfg: JointConfig = JointConfig()) -> JointModel | None:
    """Centre and covariance of the most regular months, by repeated trimming: the months
    nearest to the present centre are kept, and their sums give the next one.

    Each round reads ``scores`` twice and brings back sums of products only, so store them
    first. Features that no month has are left out; months that miss another one don't take part.
    None if there are too few months.
    """
    known = scores.agg(*(F.count(f).alias(f) for f in cfg.features)).first()
    features = tuple(f for f in cfg.features if known[f])
    complete = scores.dropna(subset=list(features)) if features else scores.where("false")
    size = len(features)
    if size < 2 or complete.count() < 10 * size:
        return None
    centre, inverse, spread = np.zeros(size), np.eye(size), np.inf
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    for _ in range(cfg.rounds):
        distance = _distance(features, centre, inverse)
        limit = complete.select(F.percentile_approx(distance, cfg.share, 10_000)).first()[0]
        sums = complete.where(distance <= limit).agg(
            F.count(F.lit(1)), *(F.sum(f) for f in features), *(F.sum(F.col(features[i]) * F.col(features[j])) for i, j in pairs)
        ).first()
        n, centre = sums[0], np.array(sums[1 : size + 1]) / sums[0]
        covariance = np.zeros((size, size))
        for (i, j), total in zip(pairs, sums[size + 1 :]):
            covariance[i, j] = covariance[j, i] = total / n - centre[i] * centre[j]
        covariance += 1e-6 * np.eye(size)  # features that repeat each other
        inverse = np.linalg.inv(covariance)
        before, spread = spread, np.linalg.slogdet(covariance)[1]
        if spread > before - 1e-4:
            break
    # Trimmed months are too close together: stretch until half of all lie within the median.
    middle = complete.select(F.percentile_approx(_distance(features, centre, inverse), 0.5, 10_000)).first()[0]
    return JointModel(features, centre, covariance * middle / chi_square_median(size))


def _rate(model: JointModel):
    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            off = batch[list(model.features)].to_numpy(float) - model.centre
            known = ~np.isnan(off)
            out = batch[KEYS].copy()
            out["n_features"] = known.sum(axis=1).astype("int32")
            out["distance"], out["chance"], out["drivers"] = np.nan, 1.0, None
            drivers = np.empty(len(batch), object)
            # Months that miss the same features are rated by the model of the others.
            for pattern in np.unique(known, axis=0):
                rows = np.flatnonzero((known == pattern).all(axis=1))
                if pattern.sum() < 2:
                    continue
                inverse = np.linalg.inv(model.covariance[np.ix_(pattern, pattern)])
                part = off[np.ix_(rows, pattern)]
                shares = part * (part @ inverse)
                squared = shares.sum(axis=1)
                out.iloc[rows, out.columns.get_loc("distance")] = np.sqrt(squared)
                out.iloc[rows, out.columns.get_loc("chance")] = chi_square_tail(int(pattern.sum()), squared)
                names = np.array(model.features)[pattern]
                for row, order in zip(rows, np.argsort(-shares, axis=1, kind="stable")[:, :3]):
                    drivers[row] = [str(name) for name in names[order]]
            out["drivers"] = drivers
            out["largest_z"] = np.max(np.abs(np.where(known, batch[list(model.features)].to_numpy(float), 0)), axis=1)
            yield out

    return rate


def joint_anomalies(scores: DataFrame, model: JointModel | None, cfg: JointConfig = JointConfig()) -> DataFrame:
    """Every month of ``scores`` rated by the model: ``distance`` from the centre,
    ``chance`` of one so far out, the three features that ``drivers`` names as adding most to
    it, ``largest_z`` of any one feature, and ``is_joint_anomaly``: the chance is small
    though every feature is ordinary. Months with fewer than two features have no distance."""
    if model is None:
        scores = scores.where("false")
        model = JointModel(cfg.features, np.zeros(len(cfg.features)), np.eye(len(cfg.features)))
    rated = scores.mapInPandas(
        _rate(model), "station_name string, year bigint, month bigint, n_features int, distance double, chance double, "
        "drivers array<string>, largest_z double",
    )
    distance = F.when(F.col("n_features") >= 2, F.col("distance"))
    flagged = (F.col("chance") < cfg.chance) & (F.col("largest_z") < cfg.ordinary)
    return rated.withColumn("distance", distance).withColumn("is_joint_anomaly", flagged)
