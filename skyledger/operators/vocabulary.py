"""The controlled vocabulary of station names: which spellings mean one station."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Unicode white space.
_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def common_spelling(name: str) -> str:
    """What all spellings of a station share: composed, lower case, single spaces. Accents
    and punctuation stay."""
    return _SPACE.sub(" ", unicodedata.normalize("NFC", name).lower()).strip(" ")


def _with_station(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(station=[common_spelling(name) for name in batch["station_name"]])


def station_vocabulary(daily: DataFrame) -> DataFrame:
    """One row per spelling: ``canonical_name`` is its station's most frequent one (ties to
    the first in code-point order), ``n_rows`` the rows with this spelling, and
    ``n_shared_dates`` the dates on which another spelling of the station has a row too: a
    merge would make them repeated days."""
    named = daily.where("station_name is not null")
    counts = named.groupBy("station_name").agg(F.count(F.lit(1)).alias("n_rows"))
    spellings = counts.mapInPandas(_with_station, "station_name string, n_rows bigint, station string")
    station = Window.partitionBy("station")
    canonical = F.first("station_name").over(station.orderBy(F.col("n_rows").desc(), "station_name"))
    spellings = spellings.select("*", canonical.alias("canonical_name"), F.count(F.lit(1)).over(station).alias("_n"))
    several = spellings.where("_n > 1").select("station_name", "canonical_name")
    shared = (
        named.select("station_name", "date").distinct().join(several, "station_name")
        .groupBy("canonical_name", "date").agg(F.collect_set("station_name").alias("names"))  # one per spelling
        .where(F.size("names") > 1).select(F.explode("names").alias("station_name"))
        .groupBy("station_name").agg(F.count(F.lit(1)).alias("n_shared_dates"))
    )
    return spellings.join(shared, "station_name", "left").select(
        "station_name", "canonical_name", "n_rows", F.coalesce("n_shared_dates", F.lit(0)).cast("bigint").alias("n_shared_dates")
    )
