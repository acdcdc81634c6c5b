"""Jobs that compare stations with each other: neighbours, gap-free series, breaks, names.

The daily values and the neighbours are stored once under the session's checkpoint folder,
since every step reads them again. The daily table itself is never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import neighbours as N
from skyledger.operators.vocabulary import station_vocabulary
from skyledger.plans.climate import daily_obs
from skyledger.session import run_folder
from skyledger.sources.tables import write_table


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_folder(df.sparkSession, name)
    write_table(df, path, what=name)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _values_and_neighbours(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    values = _stored(N.daily_values(daily_obs(spark, tables_dir)), "daily_values")
    return values, _stored(N.nearest_stations(values), "neighbours")


def station_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's five closest relatives by the correlation of daily temperature changes."""
    return N.nearest_stations(_stored(N.daily_values(daily_obs(spark, tables_dir)), "daily_values"))


def gap_free_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An unbroken daily mean temperature per station, missing days estimated from its
    neighbours and marked."""
    return N.fill_gaps(*_values_and_neighbours(spark, tables_dir))


def station_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each station shifts most against its neighbours: the mark of a moved
    or replaced instrument."""
    return N.largest_shift(N.departures(*_values_and_neighbours(spark, tables_dir)))


def station_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The controlled vocabulary of station names: every spelling with its canonical one."""
    return station_vocabulary(daily_obs(spark, tables_dir))
