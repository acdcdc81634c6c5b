"""Fetched CSV downloads and their merge into the station archive.

A fetched link carries a percent-encoded, ``;``-separated CSV after its first comma.
Decoding, splitting and keying by header name are column expressions, so every
payload is decoded where it is read; merging groups records per station-year, a
group bounded by the days of one year.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.casting import strip_unicode
from skyledger.schema import RAW_MONTH_KEY, RAW_STATION_KEY, RAW_YEAR_KEY
from skyledger.session import checkpoint_root
from skyledger.sources.tables import write_table

log = logging.getLogger(__name__)

ARCHIVE_FILE_PATTERN = r"(^|/)meteo_([^/]*)\.json$"


def station_slug(station: Column) -> Column:
    """File-name slug of a station: lower case, each space replaced by ``_``."""
    return F.replace(F.lower(station), F.lit(" "), F.lit("_"))


def archive_slug(source_file: Column) -> Column:
    """Slug of an archive file path ``.../meteo_<slug>.json``; null for other paths."""
    slug = F.regexp_extract(source_file, ARCHIVE_FILE_PATTERN, 2)
    return F.when(source_file.rlike(ARCHIVE_FILE_PATTERN), slug)


def percent_decode(text: Column) -> Column:
    """Percent-decode as UTF-8, keeping ``+`` and any ``%`` not followed by two hex
    digits literally (URL form decoding would turn ``+`` into a space and fail on a
    stray ``%``)."""
    protected = F.regexp_replace(F.replace(text, F.lit("+"), F.lit("%2B")), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(protected)


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """One row per data line (non-empty line after the header) of every payload row,
    with its cells keyed by the header names (``fields``) and its 1-based number among
    the payload's data lines (``line_index``)."""
    body = F.get(F.split("href", ",", 2), F.lit(1))
    decoded = payloads.select(
        "payload_id", "station", "year", "month",
        F.split(percent_decode(body), "\n").alias("_lines"),
    )
    lines = decoded.select(
        "payload_id", "station", "year", "month",
        F.split(F.col("_lines")[0], ";").alias("_header"),
        F.posexplode(F.filter("_lines", lambda x, i: (i > 0) & (F.length(x) > 0))).alias("_pos", "_line"),
    )
    cells = F.split(F.col("_line"), ";")
    indexed = F.transform(
        F.col("_header"), lambda name, i: F.struct(name.alias("name"), i.alias("i"))
    )
    usable = F.filter(
        indexed,
        lambda h: (F.length(h["name"]) > 0)
        & (h["i"] < F.size(cells))
        & (F.array_position(F.col("_header"), h["name"]) == h["i"] + 1),
    )
    fields = F.map_from_entries(F.transform(usable, lambda h: F.struct(h["name"], cells[h["i"]])))
    return lines.select(
        "payload_id", "station", "year", "month",
        (F.col("_pos") + 1).cast("int").alias("line_index"),
        fields.alias("fields"),
    )


def combine_payload_batches(decoded: DataFrame) -> DataFrame:
    """Raw archive records from decoded lines: the cells plus ``anno`` and ``stazione``
    and, for a one-month fetch, ``mese``; stamped keys replace cells of the same name."""
    month_stamped = F.col("month").isNotNull()
    cells = F.map_filter(
        "fields",
        lambda k, v: ~k.isin(RAW_YEAR_KEY, RAW_STATION_KEY) & ~((k == RAW_MONTH_KEY) & month_stamped),
    )
    stamp = F.map_from_entries(F.filter(
        F.array(
            F.struct(F.lit(RAW_YEAR_KEY).alias("k"), F.col("year").cast("string").alias("v")),
            F.struct(F.lit(RAW_STATION_KEY).alias("k"), F.col("station").alias("v")),
            F.struct(F.lit(RAW_MONTH_KEY).alias("k"), F.col("month").cast("string").alias("v")),
        ),
        lambda e: e["v"].isNotNull(),
    ))
    return decoded.select(
        "payload_id", "station", "year", "month", "line_index",
        F.map_concat(cells, stamp).alias("record"),
    )


def offered_years(options: DataFrame) -> DataFrame:
    """Distinct ``(station, year)`` a download form offers: enabled options whose text,
    stripped, is all ASCII digits."""
    text = strip_unicode(F.col("year_text"))
    return (
        options.where(F.col("enabled") & text.rlike(r"^[0-9]+$"))
        .select("station", text.try_cast("bigint").alias("year"))
        .where(F.col("year").isNotNull())
        .distinct()
    )


def stored_years(archive: DataFrame) -> DataFrame:
    """``(slug, entry_key)`` of every archive entry, whatever its value."""
    return archive.select(
        archive_slug(F.col("source_file")).alias("slug"), F.col("entry_key")
    ).where(F.col("slug").isNotNull())


def pending_fetch_years(options: DataFrame, archive: DataFrame) -> DataFrame:
    """Offered years the station's archive file does not hold yet."""
    offered = offered_years(options).withColumns(
        {"slug": station_slug(F.col("station")), "entry_key": F.col("year").cast("string")}
    )
    return offered.join(stored_years(archive), ["slug", "entry_key"], "left_anti").select("station", "year")


def _fetch_order(left: Column, right: Column) -> Column:
    """Comparator of records by fetch time, payload id, then line position."""
    out = F.lit(0)
    for key in ("line_index", "payload_id", "fetched_at"):
        out = F.when(left[key] < right[key], -1).when(left[key] > right[key], 1).otherwise(out)
    return out


def new_archive_entries(payloads: DataFrame, archive: DataFrame) -> DataFrame:
    """New year entries for the archive: one per payload ``(station, year)`` that the
    station's file does not hold and that has data lines.

    Repeated payload rows count once. Records keep fetch order (``fetched_at``,
    ``payload_id``, ``line_index``). Columns: ``station, year, slug, source_file,
    entry_key, entry_json, n_records, landed_at``.
    """
    unique = payloads.dropDuplicates(["payload_id"])
    records = combine_payload_batches(decode_payloads(unique)).join(
        unique.select("payload_id", "fetched_at"), "payload_id"
    )
    keyed = records.withColumns(
        {"slug": station_slug(F.col("station")), "entry_key": F.col("year").cast("string")}
    )
    fresh = keyed.join(stored_years(archive), ["slug", "entry_key"], "left_anti")
    grouped = fresh.groupBy("station", "year", "slug", "entry_key").agg(
        F.array_sort(
            F.collect_list(F.struct("fetched_at", "payload_id", "line_index", "record")), _fetch_order
        ).alias("_recs"),
        F.max("fetched_at").alias("landed_at"),
    )
    return grouped.select(
        "station", "year", "slug",
        F.concat(F.lit("meteo_"), F.col("slug"), F.lit(".json")).alias("source_file"),
        "entry_key",
        F.to_json(F.transform("_recs", lambda r: r["record"])).alias("entry_json"),
        F.size("_recs").cast("bigint").alias("n_records"),
        "landed_at",
    )


def merge_payloads_into_archive(
    spark: SparkSession, payloads: DataFrame, archive: DataFrame, archive_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Append new year entries to the archive folder, never replacing a stored year.

    The folder is partitioned by station slug and year key, and each run overwrites only
    the partitions it adds (dynamic partition overwrite): a rerun after an interruption
    rewrites the same entries instead of adding them twice, and a rerun over the merged
    archive finds nothing new. ``fmt="json"`` keeps the entries as JSON lines, one
    folder per station and year. Returns the entries written in this run.
    """
    # Kept, so that the answer is what was written even if ``archive`` reads that folder.
    checkpoint_root(spark)
    entries = new_archive_entries(payloads, archive).checkpoint()
    written = write_table(
        entries.select("slug", "entry_key", "station", "year", "source_file", "entry_json", "n_records", "landed_at"),
        archive_dir,
        partition_by=("slug", "entry_key"),
        what="new archive entries",
        options={"partitionOverwriteMode": "dynamic"},
        fmt=fmt,
    )
    log.info("merged %d new year entries", written)
    return entries.select("station", "year", "source_file", "n_records")
