"""Exact global ranks without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here rows
are range-partitioned and sorted by the ordering columns, numbered by their position in
the partition, and shifted by the row counts of the partitions before them; only one
count per partition is combined, so each task holds one partition's rows. The numbered
rows are written once and read for both steps: two separate shuffles could cut the
partitions differently, and rows would be lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import run_folder

# monotonically_increasing_id() keeps the row's position inside its partition in the
# low 33 bits.
_POSITION_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order_cols: list[str], name: str = "row_number") -> DataFrame:
    """Adds ``name``: the 1-based position of each row in the order of ``order_cols``
    (ties broken arbitrarily but consistently within one run)."""
    ranged = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns({"_pid": F.spark_partition_id(), "_pos": F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS))})
    )
    path = run_folder(df.sparkSession, "ranks")
    ranged.write.parquet(path)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(path)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return ranged.join(offsets, "_pid").withColumn(name, F.col("_offset") + F.col("_pos") + 1).drop(
        "_pid", "_offset", "_pos"
    )
