"""Reading identified texts, and finding exact copies among them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import run_folder


def identified(docs: DataFrame, key: str = "doc_id", text: str = "text", **more: Column) -> DataFrame:
    """``doc_id`` (bigint) and ``text`` of every row with an identifier; null text is
    empty. Further columns are taken as named."""
    return docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
        *(column.alias(name) for name, column in more.items()),
    )


def join_counted(rows: DataFrame, counted: DataFrame, on: str | list[str]) -> DataFrame:
    """Joins rows with a grouped table of their keys, so that a key of very many rows is
    dealt out over several tasks.

    Adaptive execution splits a large partition only if both sides of the join come
    straight from a shuffle. A grouped table doesn't, as its last step runs in the join's own
    stage; rebalancing its few rows first sets the two apart.
    """
    return rows.join(counted.hint("rebalance"), on)


def with_copies(texts: DataFrame) -> DataFrame:
    """Adds ``again``, whether a row with a smaller doc_id holds exactly the same text, and
    ``copies``, the number of rows that hold it.

    Only digests are grouped, so a group of copies of any size costs one row per task.
    The texts themselves are shuffled once, by doc_id; later uses of the returned rows in
    the same query read that exchange again.
    """
    digests = texts.select("doc_id", F.unhex(F.md5("text")).alias("_digest"))
    groups = digests.groupBy("_digest").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("copies"))
    leaders = join_counted(digests, groups, "_digest").groupBy("doc_id").agg(
        (F.min("leader") < F.col("doc_id")).alias("again"), F.max("copies").alias("copies")
    )
    return texts.join(leaders, "doc_id")


def byte_rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The named columns of each row, the text as UTF-8 bytes."""
    for batch in batches:
        columns = []
        for name in names:
            column = batch.column(name)
            columns.append((column.cast(pa.binary()) if pa.types.is_string(column.type) else column).to_pylist())
        yield from zip(*columns)


class Rows:
    """Collects output rows and hands them on in batches of bounded size."""

    def __init__(self, schema: pa.Schema, rows: int = 50_000, size: int = 16_000_000):
        self.schema, self.limit, self.size_limit = schema, rows, size
        self.columns: list[list] = [[] for _ in schema]
        self.size = 0

    def add(self, *values, size: int = 0) -> None:
        for column, value in zip(self.columns, values):
            column.append(value)
        self.size += size

    def full(self) -> bool:
        return len(self.columns[0]) >= self.limit or self.size >= self.size_limit

    def take(self) -> pa.RecordBatch:
        arrays = [pa.array(c, f.type) for c, f in zip(self.columns, self.schema)]
        self.columns, self.size = [[] for _ in self.schema], 0
        return pa.RecordBatch.from_arrays(arrays, schema=self.schema)


def merged(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Joins many small batches into fewer of about ``rows`` rows."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, count = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps neither
    repeat the work nor depend on the executors that did it."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
