import pytest

from skyledger.sources.tables import read_table


def test_a_missing_required_column_is_named(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    assert read_table(spark, path, required=["id"]).count() == 3
    with pytest.raises(ValueError, match="station_name"):
        read_table(spark, path, required=["id", "station_name"])
