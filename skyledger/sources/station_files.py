"""Station files read piece by piece: one JSON object per station, year -> day records.

A file is cut into pieces at every ``}``, so neither Spark nor a Python worker ever holds
one as a single value. The pieces of a file come together in order, and its members are
cut out as text; the records themselves are parsed where all archive entries are.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.ranking import global_row_number
from skyledger.session import run_folder
from skyledger.sources.payloads import percent_decode

# A whole string, a mark of structure, or (in the last place) a number, true, false, null.
_TOKEN = re.compile(rb'"(?:[^"\\]|\\.)*"|[{}\[\],:]|[^\s"{}\[\],:]+|"', re.DOTALL)
_ENTRY_BYTES = 4_000_000


class MemberReader:
    """Cuts the members of one JSON object out of text that arrives in pieces.

    ``feed`` returns what has been completed: ``(member, name, value)`` with the member's
    number, its name and its value's text, unchanged. A list longer than ``size`` bytes
    comes as several lists. Structure outside the values is checked here; the values are
    left for the JSON parser to check.
    """

    def __init__(self, size: int = _ENTRY_BYTES):
        self.size, self.rest = size, b""
        self.depth, self.member, self.name = 0, -1, None
        self.awaited = "{"
        self.value: list[bytes] = []
        self.held, self.cut = 0, False

    def _keep(self, text: bytes) -> None:
        self.value.append(text)
        self.held += len(text)

    def _take(self) -> tuple[int, str, str]:
        value = b"".join(self.value).strip()
        if self.cut and value[1:-1].strip() == b"":
            raise ValueError("a list ends with a comma")
        self.value, self.held = [], 0
        return self.member, self.name, value.decode()

    def _outside(self, token: bytes) -> bool:
        """One token of the object itself; tells whether it ends a plain value."""
        if self.awaited == "name or end" and token == b"}" or self.awaited == "comma or end" and token == b"}":
            self.awaited, self.depth = "nothing", 0
        elif self.awaited == "{" and token == b"{":
            self.awaited, self.depth = "name or end", 1
        elif self.awaited in ("name", "name or end") and token[:1] == b'"':
            self.name, self.member, self.awaited = json.loads(token, strict=False), self.member + 1, ":"
        elif self.awaited == ":" and token == b":":
            self.awaited = "value"
        elif self.awaited == "comma or end" and token == b",":
            self.awaited = "name"
        elif self.awaited == "value" and token not in (b"}", b"]", b",", b":"):
            self._keep(token)
            self.awaited, self.cut = "comma or end", False
            if token not in (b"{", b"["):
                return True
            self.depth = 2
        else:
            raise ValueError(f"expected {self.awaited}, found {token[:40]!r}")
        return False

    def feed(self, piece: bytes) -> list[tuple[int, str, str]]:
        text, done = self.rest + piece, []
        self.rest, start = b"", 0  # what lies before ``start`` has been kept
        for found in _TOKEN.finditer(text):
            token = found[0]
            if token == b'"':  # a string that goes on in the next piece
                text, self.rest = text[: found.start()], text[found.start() :]
                break
            if self.depth < 2:
                if self._outside(token):
                    done.append(self._take())
                start = found.end()
            elif token in (b"{", b"["):
                self.depth += 1
            elif token in (b"}", b"]"):
                self.depth -= 1
                if self.depth == 1:
                    self._keep(text[start : found.end()])
                    done.append(self._take())
                    start = found.end()
            elif token == b"," and self.depth == 2 and self.held + found.start() - start >= self.size and self.value[0] == b"[":
                self._keep(text[start : found.start()] + b"]")
                done.append(self._take())
                self.value, self.cut, start = [b"["], True, found.end()
        if self.depth >= 2:
            self._keep(text[start:])
        return done

    def close(self) -> None:
        if self.rest or self.awaited != "nothing":
            raise ValueError("the text ends early")


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of each file, from its pieces in order."""
    current, reader, left, landed, position = None, None, 0, None, 0
    names = ["source_file", "landed_at", "position", "member", "entry_key", "entry_json"]
    landed_type = None

    def finish() -> None:
        if reader is not None:
            reader.close()

    for batch in batches:
        landed_type = batch.schema.field("landed_at").type
        rows, held = [], 0
        columns = (batch.column(c).to_pylist() for c in ("source_file", "landed_at", "size", "piece"))
        for source, landed, size, piece in zip(*columns):
            try:
                if source != current:
                    finish()
                    current, reader, left, position = source, MemberReader(), size, 0
                # Each piece was followed by a brace, but for the last one if the file has none there.
                left -= len(piece) + 1
                found = reader.feed(piece + b"}" if left >= 0 else piece)
            except ValueError as error:
                raise ValueError(f"station file is not a JSON object: {current}: {error}") from error
            for member, name, value in found:
                rows.append((source, landed, position, member, name, value))
                position += 1
                held += len(value)
            if held >= 4 * _ENTRY_BYTES:
                yield _batch(rows, names, landed_type)
                rows, held = [], 0
        yield _batch(rows, names, landed_type)
    try:
        finish()
    except ValueError as error:
        raise ValueError(f"station file is not a JSON object: {current}: {error}") from error


def _batch(rows: list[tuple], names: list[str], landed_type: pa.DataType) -> pa.RecordBatch:
    types = [pa.string(), landed_type, pa.int64(), pa.int64(), pa.string(), pa.string()]
    columns = list(zip(*rows)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def read_archive_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """Station files as archive entries: ``entry_id, source_file, entry_key, entry_json,
    landed_at``, one per member, its text unchanged.

    A file of any size is read as a stream, by one task; different files are read side by
    side. Lists of more than 4 MB come as several entries of the same key. Of a name that
    an object repeats, the last member counts. An entry id is its file's rank by name and its
    position in the file; ``landed_at`` is the file's modification time. A file that is
    not a JSON object stops the job, an empty one too.
    """
    source = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    # Readers skip files without a byte, though they are listed.
    listed = source.format("binaryFile").load(folder).select("path")
    if listed.count() != len(listed.inputFiles()):
        raise ValueError(f"station file is not a JSON object: an empty file lies in {folder}")
    pieces = source.text(folder, lineSep="}").select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_size").alias("size"), F.col("_metadata.file_block_start").alias("block"),
        # Within one block of a file this number rises with the position.
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("piece"),
    )
    found = pieces.repartition("source_file").sortWithinPartitions("source_file", "block", "place").mapInArrow(
        _entries,
        "source_file string, landed_at timestamp, position long, member long, entry_key string, entry_json string",
    )
    path = run_folder(spark, "station-files")
    found.write.parquet(path)
    entries = spark.read.schema(found.schema).parquet(path)
    # Members that a later one of the same name replaces; hardly any file has one.
    members = entries.select("source_file", "entry_key", "member").distinct()
    last = members.groupBy("source_file", "entry_key").agg(F.max("member").alias("_last"), F.count(F.lit(1)).alias("_n"))
    replaced = members.join(last.where("_n > 1"), ["source_file", "entry_key"]).where("member < _last")
    entries = entries.join(replaced.select("source_file", "member"), ["source_file", "member"], "left_anti")
    ranks = global_row_number(entries.select("source_file").distinct(), ["source_file"], "_file")
    return entries.join(ranks, "source_file").select(
        (F.shiftleft("_file", 32) + F.col("position")).alias("entry_id"),
        percent_decode(F.col("source_file")).alias("source_file"), "entry_key", "entry_json", "landed_at",
    )
