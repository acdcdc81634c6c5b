import random

import numpy as np
import pytest

from skyledger.functions.quantiles import exact_percentiles


def test_exact_percentiles_match_numpy_on_skewed_groups(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(-50, 50)) / 4) for _ in range(3000)]  # one group holds most rows
    rows += [("small", float(v)) for v in (5, 1, 3)]
    rows += [("one", 7.0), ("nulls", None), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    out = {r.g: r for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    assert set(out) == {"hot", "small", "one"}
    for g in ("hot", "small", "one"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert out[g].n == len(vals)
        for i, q in enumerate(probs):
            assert out[g][f"p{i}"] == pytest.approx(float(np.quantile(vals, q)), abs=1e-12)


def test_global_row_number_is_a_dense_order(spark):
    from skyledger.functions.ranking import global_row_number

    rows = [(f"f{i % 37:02d}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "f string, pos int").repartition(9)
    out = global_row_number(df, ["f", "pos"], "rn").collect()
    ranks = {(r.f, r.pos): r.rn for r in out}
    expected = {key: i + 1 for i, key in enumerate(sorted(ranks))}
    assert ranks == expected


def test_exact_percentiles_of_many_values_with_a_frequent_one(spark):
    # A third of the rows hold one value; the rest spread over many ranges.
    df = spark.range(300_000).selectExpr(
        "cast(id % 2 as string) AS g", "CASE WHEN id % 3 = 0 THEN 0D ELSE (id * 7919 % 100003) / 7D - 5000 END AS v"
    )
    probs = [0.01, 0.25, 0.37, 0.5, 0.999]
    ids = np.arange(300_000)
    values = np.where(ids % 3 == 0, 0.0, (ids * 7919 % 100003) / 7.0 - 5000)
    out = {r.g: r for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    assert set(out) == {"0", "1"}
    for g in (0, 1):
        assert out[str(g)].n == 150_000
        expected = np.quantile(values[ids % 2 == g], probs)
        assert [out[str(g)][f"p{i}"] for i in range(len(probs))] == pytest.approx(list(expected), abs=1e-8)


def test_exact_percentiles_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "g string, v double")
    assert exact_percentiles(empty, ["g"], "v", [0.5]).collect() == []
