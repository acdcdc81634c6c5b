"""Raw station archive: JSON entries keyed by year, flattened to one row per record.

The archive table holds one row per top-level entry of a station file
(``entry_id, source_file, entry_key, entry_json, landed_at``). A year entry holds a
JSON list of day records; other entries (notes) hold strings or objects and carry no
records. Each entry is parsed once, into ``VARIANT`` values, so later steps can tell a
JSON number from a numeric string without parsing the text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.casting import variant_kind, variant_to_text
from skyledger.schema import RAW_STATION_KEY

ARCHIVE_COLUMNS = ["entry_id", "source_file", "entry_key", "entry_json", "landed_at"]


def _checked_records(entry_json: Column, entry_id: Column) -> Column:
    """Parse an entry as a list of variants; stop the job on text that is not JSON.

    The text is parsed inside a list, so that anything after its first value shows: a
    second value makes the outer list longer, other trailing text makes it invalid. Only
    entries that hold no list are parsed again, to tell valid JSON of another kind
    (skipped) from invalid text (an error).
    """
    wrapped = F.concat(F.lit("["), entry_json, F.lit("]"))
    lists = F.from_json(wrapped, "array<array<variant>>")
    held = F.when(lists.isNull() | F.get(lists, F.lit(0)).isNull(), F.size(F.from_json(wrapped, "array<variant>"))).otherwise(F.size(lists))
    return F.when(
        entry_json.isNotNull() & ((held != 1) | held.isNull()),
        F.raise_error(F.concat(F.lit("archive entry is not valid JSON: entry_id="), entry_id.cast("string"))),
    ).otherwise(F.get(lists, F.lit(0)))


def archive_records(archive: DataFrame) -> DataFrame:
    """One row per element of every list entry, in list order.

    Columns: ``entry_id, source_file, record_index`` (0-based position in the list),
    ``element`` (the element as a variant) and ``rec`` (the element as a
    ``map<string,variant>``, null when the element is not an object). Of a key that a
    record repeats, the last value counts; the session is set to allow that.
    """
    archive.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Parsed before the generator, which would parse the text again at each mention of it; so
    # would a filter on empty lists, which Spark derives when a plain column is exploded.
    parsed = archive.select("entry_id", "source_file", _checked_records(F.col("entry_json"), F.col("entry_id")).alias("elements"))
    elements = F.coalesce("elements", F.array().cast("array<variant>"))
    exploded = parsed.select("entry_id", "source_file", F.posexplode(elements).alias("record_index", "element"))
    return exploded.select(
        "entry_id",
        "source_file",
        F.col("record_index").cast("int").alias("record_index"),
        "element",
        F.try_variant_get("element", "$", "map<string,variant>").alias("rec"),
    )


def raw_value(key: str) -> Column:
    """The variant value of one raw key of a record, null when the key is absent."""
    return F.try_element_at(F.col("rec"), F.lit(key))


def record_json(element: Column, rec: Column) -> Column:
    """A record as JSON text. Non-finite numbers are written bare (``NaN``), as the raw
    archive writes them, rather than quoted as Spark's JSON writer does."""
    def entry_text(e: Column) -> Column:
        piece = F.to_json(F.create_map(e.getField("key"), e.getField("value")))
        piece = piece.substr(F.lit(2), F.length(piece) - 2)
        as_double = F.try_variant_get(e.getField("value"), "$", "double")
        non_finite = (variant_kind(e.getField("value")) == "DOUBLE") & (
            F.isnan(as_double) | (F.abs(as_double) == F.lit(float("inf")))
        )
        return F.when(non_finite, F.regexp_replace(piece, r'"([^"]*)"$', "$1")).otherwise(piece)

    obj = F.concat(F.lit("{"), F.array_join(F.transform(F.map_entries(rec), entry_text), ","), F.lit("}"))
    return F.when(rec.isNotNull(), obj).otherwise(F.to_json(element))


def flatten_archive(archive: DataFrame) -> DataFrame:
    """Flatten archive entries into one row per raw record.

    ``station`` is the record's station value as text and ``record`` the record as JSON
    text. Entries whose value is not a list yield nothing; invalid JSON stops the job.
    """
    recs = archive_records(archive)
    return recs.select(
        "entry_id",
        "source_file",
        "record_index",
        variant_to_text(raw_value(RAW_STATION_KEY)).alias("station"),
        record_json(F.col("element"), F.col("rec")).alias("record"),
    )
