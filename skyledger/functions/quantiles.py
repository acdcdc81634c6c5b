"""Exact, linearly interpolated quantiles of groups of any size.

Spark's ``percentile`` buffers a whole group in one task, which is right for small
groups (the days of a month, the months of a station) and wrong for a global
distribution. Here equal values are counted first, so a value that fills a third of a
table is one row. The counted values are dealt out by range and written once; the row
counts of the ranges then tell which of them hold a wanted rank, and only those are
sorted. No task holds more than one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import run_folder


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float]) -> DataFrame:
    """Per group: ``n`` (non-null values) and one column ``p<k>`` per probability, the
    value at position ``q (n - 1)`` of the sorted values, interpolated linearly between
    its two neighbours (the definition of ``percentile`` and ``quantile_cont``).

    Groups without a non-null value are absent.
    """
    g, spark = list(group_cols), df.sparkSession
    values = df.select(*g, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ranged = (
        values.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_n"))
        .repartitionByRange(*g, "_v")
        .withColumn("_range", F.spark_partition_id())
    )
    path = run_folder(spark, "percentiles")
    ranged.write.parquet(path)
    counted = spark.read.schema(ranged.schema).parquet(path)

    group = Window.partitionBy(*g)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.groupBy(*g, "_range").agg(F.sum("_n").alias("_rows")).select(
        *g, "_range", "_rows",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
        F.sum("_rows").over(group).alias("n"),
    )
    # Two ranks per probability: the neighbours below (side 0) and above (side 1).
    ranks = F.array(*[
        F.struct(
            F.lit(i).alias("prob"), F.lit(side).alias("side"),
            F.least(F.floor(F.lit(q) * (F.col("n") - 1)) + side, F.col("n") - 1).alias("rank"),
        )
        for i, q in enumerate(probs) for side in (0, 1)
    ])
    inside = F.filter(ranks, lambda r: (r["rank"] >= F.col("_start")) & (r["rank"] < F.col("_start") + F.col("_rows")))
    holding = ranges.select(*g, "_range", "n", "_start", inside.alias("_wanted")).where(F.size("_wanted") > 0)

    so_far = Window.partitionBy(*g, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        counted.join(holding, [*g, "_range"])
        .withColumn("_end", F.col("_start") + F.sum("_n").over(so_far))
        .select(*g, "n", "_v", "_n", "_end", F.inline("_wanted"))
        .where("rank < _end and rank >= _end - _n")
    )

    def percentile(i: int, q: float):
        low, high = (F.max(F.when((F.col("prob") == i) & (F.col("side") == side), F.col("_v"))) for side in (0, 1))
        at = F.lit(q) * (F.col("n") - 1)
        return (low + (at - F.floor(at)) * (high - low)).alias(f"p{i}")

    return found.groupBy(*g, "n").agg(*[percentile(i, q) for i, q in enumerate(probs)])
