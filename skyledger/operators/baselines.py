"""Normal and extreme readings of every station, kept current year by year.

Each year's readings are summarised once, in a sketch of bounded size per station and
measure. The sketches are stored; what is normal up to any year comes from merging them,
so a new year never needs the readings of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schema import MEASURES

SERIES = ["station_name", "measure"]
SKETCH_SIZE = 2000  # a rank error of about 0.2% of the readings, well within 1%


def yearly_sketches(daily: DataFrame) -> DataFrame:
    """One row per station, measure and year with readings: their number and a quantile
    sketch. Repeated rows count each time."""
    readings = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES))
    return (
        daily.select("station_name", "year", F.inline(readings)).where("value is not null")
        .groupBy(*SERIES, "year")
        .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
    )


def running_baselines(sketches: DataFrame) -> DataFrame:
    """For each year of each series, over all readings up to its end: ``n_readings``, and the
    approximate ``median`` and ``p99``, which are readings themselves."""
    so_far = Window.partitionBy(*SERIES).orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = sketches.select(
        *SERIES, "year", F.sum("n").over(so_far).alias("n_readings"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(so_far).alias("sketch"),
    )
    return merged.select(
        *SERIES, "year", "n_readings", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.99)).alias("p99"),
    )
