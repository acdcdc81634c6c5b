import numpy as np
import pytest

from skyledger.llm.nearest import top_inner_products, whole_components

SCHEMA = "vec_id long, embedding array<float>, score string, v string"


@pytest.mark.parametrize("scale, width", [(1, 24), (300, 3), (1e6, 5)])
def test_search_matches_brute_force(spark, scale, width):
    rng = np.random.default_rng(width)
    vectors = (rng.normal(size=(700, width)) * scale).astype(np.float32)
    vectors[100:140] = vectors[100]  # ties
    rows = [(i, v.tolist(), "clash", None) for i, v in enumerate(vectors)]
    odd = [(1000, None, "", ""), (1020, [None] * width, "", ""), (1040, [float("nan")] * width, "", ""),
           (1060, [float("-inf")] + [0.0] * (width - 1), "", ""), (None, [1.0] * width, "", "")]
    table = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(3).select("vec_id", whole_components("embedding").alias("v"))
    got = top_inner_products(table.where("vec_id % 20 = 0"), table, k=7, query_rows=16, vector_rows=150).collect()
    whole = np.floor(vectors.astype(float) * 64).astype(np.int64)
    expected = []
    for q in range(0, 700, 20):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q)[:7]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == expected


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3]), (5, [-1, 4])], "vec_id long, v array<long>")
    got = top_inner_products(table.where("vec_id = 0"), table).collect()
    assert list(map(tuple, got)) == [(0, 1, 5, 7), (0, 2, 1, 3)]
    assert top_inner_products(table.where("vec_id = 9"), table).count() == 0
    assert top_inner_products(table, table.limit(0)).count() == 0


def test_repeated_query_rows_count_once(spark):
    table = spark.createDataFrame([(0, [1, 2]), (0, [1, 2]), (1, [3, 0]), (5, [-1, 4]), (6, [9, 9])], "vec_id long, v array<long>")
    got = top_inner_products(table.where("vec_id = 0"), table, k=3, query_rows=1).collect()
    assert list(map(tuple, got)) == [(0, 1, 6, 27), (0, 2, 5, 7), (0, 3, 1, 3)]
