import pytest

from skyledger.llm.anchors import shared_anchors
from skyledger.llm.texts import with_copies


@pytest.fixture
def small_partitions(spark):
    """Limits for skewed partitions that fit the few rows of a test."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_an_anchor_of_most_documents_is_split(spark, small_partitions, capsys):
    anchors = spark.range(0, 200_000, numPartitions=8).selectExpr("if(id % 2 = 0, -1, id % 70000) as anchor", "id as doc_id")
    found = shared_anchors(anchors)
    assert len(found.where("array_contains(shared, -1)").collect()) == 100_000
    found.collect()
    found.explain()
    assert "skew=true" in capsys.readouterr().out


def test_a_text_of_most_documents_is_split(spark, small_partitions, capsys):
    texts = spark.range(0, 100_000, numPartitions=8).selectExpr("id as doc_id", "if(id % 50 > 0, '', string(id)) as text")
    found = with_copies(texts)
    rows = found.collect()
    assert sum(r.again for r in rows) == 97_999 and {r.copies for r in rows} == {1, 98_000}
    found.explain()
    assert "skew=true" in capsys.readouterr().out
