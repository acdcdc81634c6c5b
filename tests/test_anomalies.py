import json

import pytest
from pyspark.sql import functions as F

from skyledger.operators import anomalies as A
from skyledger.schema import CORE_FEATURES

FEATURES = [f for f, _ in CORE_FEATURES]
COVERAGES = sorted({c for _, c in CORE_FEATURES})


def monthly_rows(spark, rows):
    """Monthly rows with keys, n_days_rows, the nine features and their coverages."""
    cols = ["station_name", "year", "month", "n_days_rows", *FEATURES, *COVERAGES]
    schema = ", ".join(
        [f"{c} string" if c == "station_name" else f"{c} bigint" if c in ("year", "month", "n_days_rows") else f"{c} double"
         for c in cols]
    )
    data = []
    for r in rows:
        base = {"station_name": "S", "year": 2000, "n_days_rows": 30, **{f: 1.0 for f in FEATURES},
                **{c: 1.0 for c in COVERAGES}}
        base.update(r)
        data.append(tuple(
            None if base.get(c) is None else base[c] if c in ("station_name", "year", "month", "n_days_rows")
            else float(base[c]) for c in cols
        ))
    return spark.createDataFrame(data, schema)


def test_availability_counts_rain_coverage_twice(spark):
    df = monthly_rows(spark, [{"month": 1, "precipitation_coverage": 0.0, "pressure_mean_mean": None}])
    row = A.feature_availability(df).first()
    assert row.n_features_present == 8
    assert row.mean_coverage_core == pytest.approx(7 / 9)


def test_gate_reasons(spark):
    cases = [(27, 5, 0.5), (28, 5, 0.5), (28, 6, 0.6), (28, 9, 0.75)]
    rows = []
    for i, (n, k, cov) in enumerate(cases):
        r = {"month": i + 1, "n_days_rows": n, **{c: cov for c in COVERAGES}}
        for f in FEATURES[k:]:
            r[f] = None
        rows.append(r)
    gated = A.gate_months(monthly_rows(spark, rows)).orderBy("month").collect()
    assert [g.gate_reason for g in gated] == ["LOW_DAYS", "FEW_FEATURES", "LOW_COVERAGE", "OK"]
    assert [g.is_evaluable for g in gated] == [False, False, False, True]


def test_robust_scores_threshold_and_flag(spark):
    rows = [{"month": i + 1, "precipitation_sum": v} for i, v in enumerate([1, 2, 3, 4, 100])]
    scored = A.scored_months(monthly_rows(spark, rows)).orderBy("month").collect()
    assert [round(s.anomaly_score, 6) for s in scored] == [1.348982, 0.674491, 0.0, 0.674491, 10.0]
    assert all(s.n_features_used == 1 for s in scored)
    assert scored[0].threshold_p99 == pytest.approx(9.653959, abs=1e-6)
    assert [s.is_anomaly for s in scored] == [False, False, False, False, True]
    base = {r.feature: r for r in A.robust_station_baseline(monthly_rows(spark, rows)).collect()}
    assert base["precipitation_sum"].median == 3 and base["precipitation_sum"].mad == pytest.approx(1.4826)
    assert base["temperature_mean_mean"].mad is None
    z = {r.month: r for r in A.robust_zscores(monthly_rows(spark, rows)).where("feature = 'precipitation_sum'").collect()}
    assert z[5].z == pytest.approx(65.425604, abs=1e-6) and z[5].z_clipped == 10


def test_constant_features_give_no_score(spark):
    rows = [{"month": i + 1} for i in range(3)]
    table = A.build_anomalies(monthly_rows(spark, rows)).collect()
    assert all(r.anomaly_score is None and r.n_features_used == 0 and not r.is_anomaly for r in table)
    assert all(json.loads(r.top_features) == [] for r in table)


def test_top_features_use_clipped_z_and_feature_order(spark):
    # one month with controlled clipped z-scores: build robust columns by hand
    df = monthly_rows(spark, [{"month": 1}])
    zs = [2.0, None, -12.0, 40.0] + [None] * 5
    for f, z in zip(FEATURES, zs):
        df = df.withColumn(f"{f}__z", F.lit(z).cast("double")).withColumn(
            f"{f}__zc", F.when(F.lit(z).isNotNull(), F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.lit(z).cast("double")))))
    top = A.score_columns(df).first().top_features
    assert [t.feature for t in top] == [FEATURES[2], FEATURES[3], FEATURES[0]]
    assert [t.z for t in top] == [-10.0, 10.0, 2.0]


def test_rates_and_description(spark):
    rows = [{"month": i + 1, "precipitation_sum": v} for i, v in enumerate([1, 2, 3, 4, 100])]
    ms = monthly_rows(spark, rows)
    rates = {r.station_name: r for r in A.anomaly_rates(A.build_anomalies(ms)).collect()}
    assert rates["S"].n_months == 5 and rates["S"].n_flagged == 1 and rates[None].pct_flagged == 20.0
    desc = {r.column: r for r in A.describe_scores(A.scored_months(ms)).collect()}
    assert len(desc) == 10
    s = desc["anomaly_score"]
    assert s.n == 5 and s.p50 == pytest.approx(0.674491, abs=1e-6) and s.max == 10
    assert desc["temperature_mean_mean_z"].n == 0 and desc["temperature_mean_mean_z"].mean is None


def test_too_few_features_fail(spark):
    df = monthly_rows(spark, [{"month": 1}]).drop(*FEATURES[:6])
    with pytest.raises(ValueError):
        A.gate_months(df)
