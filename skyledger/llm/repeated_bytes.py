"""Removal of every repeated byte string, found with a column-wise Burrows-Wheeler order.

Equal strings of ``length`` bytes share an anchor (see ``anchors``), so texts are cut
into blocks around their repeated anchors, and the blocks of one anchor meet in one task.
Lined up at their anchors, equal strings fill the same columns. The task then builds the
collection's positional Burrows-Wheeler transform: each round inserts one byte of every
block, reorders the blocks by what they have read so far and updates the length of the
prefix each shares with its neighbour. Columns lie in a scratch file that the rounds read
in sequence, so memory holds one column and the order, not the blocks. A string occurs
again exactly where a neighbour shares its last ``length`` columns.

Some anchors stand in very many different surroundings, such as one inside a licence line
of a third of the corpus. Their blocks would not fit in one task. The strings around them
are counted one by one instead, by two independent 64-bit hashes, so that they spread over
all tasks.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.anchors import anchored_parts, run_hashes
from skyledger.llm.texts import Rows, byte_rows, identified, join_counted, merged, with_copies

ANCHOR_BYTES = 32
_ABSENT = 0xFF  # never part of UTF-8
_UNITS, _OTHER_UNITS = (
    np.random.default_rng(seed).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for seed in (7, 8)
)


def _units(text: bytes, units: np.ndarray = _UNITS) -> np.ndarray:
    return units[np.frombuffer(text, np.uint8)]


def _anchor_rows(length: int):
    """Each document's anchors, and how many blocks it has around each."""
    schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("blocks", pa.int64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, text in byte_rows(batches, "doc_id", "text"):
            if len(text) >= length:
                for _, at, grams in anchored_parts(_units(text), length, min(ANCHOR_BYTES, length)):
                    anchors, blocks = np.unique(grams[np.unique(at)], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors.view(np.int64)), pa.array(np.full(len(anchors), doc_id)), pa.array(blocks)],
                        schema=schema,
                    )

    return lambda batches: merged(found(batches))


def _shared_anchors(anchors: DataFrame, most: int) -> DataFrame:
    """For each document, its anchors that have two blocks or more anywhere: ``shared``
    those with at most ``most``, ``crowded`` the others."""
    repeated = anchors.groupBy("anchor").agg(F.sum("blocks").alias("_n")).where("_n > 1")
    return join_counted(anchors.select("anchor", "doc_id"), repeated, "anchor").groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("_n") <= most, F.col("anchor"))).alias("shared"),
        F.collect_set(F.when(F.col("_n") > most, F.col("anchor"))).alias("crowded"),
    )


def _string_rows(length: int):
    """Every distinct string around a document's crowded anchors, and where it starts."""
    schema = pa.schema([
        ("string", pa.int64()), ("proof", pa.int64()), ("doc_id", pa.int64()), ("starts", pa.list_(pa.int32()))
    ])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, text, crowded in byte_rows(batches, "doc_id", "text", "crowded"):
            anchors = np.array(crowded, np.int64).view(np.uint64)
            starts = np.concatenate([
                start + np.flatnonzero(np.isin(grams, anchors)[at])
                for start, at, grams in anchored_parts(_units(text), length, min(ANCHOR_BYTES, length))
            ])
            strings, proofs = (run_hashes(_units(text, u), length)[starts].view(np.int64) for u in (_UNITS, _OTHER_UNITS))
            order = np.lexsort((starts, proofs, strings))
            strings, proofs, starts = strings[order], proofs[order], starts[order]
            new = (strings[1:] != strings[:-1]) | (proofs[1:] != proofs[:-1])
            first = np.flatnonzero(np.concatenate([[True], new]))
            places = pa.ListArray.from_arrays(
                pa.array(np.append(first, len(starts)).astype(np.int32)), pa.array(starts.astype(np.int32))
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(strings[first]), pa.array(proofs[first]), pa.array(np.full(len(first), doc_id)), places],
                schema=schema,
            )

    return lambda batches: merged(found(batches))


def _blocks(text: bytes, shared: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int]]:
    """``(anchor, start, before, windows)`` of each run of strings with one repeated
    anchor: where the run starts, how far before the anchor, and how many strings."""
    for start, at, grams in anchored_parts(_units(text), length, min(ANCHOR_BYTES, length)):
        firsts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        counts = np.diff(np.append(firsts, len(at)))
        anchors = grams[at[firsts]]
        keep = np.isin(anchors, shared)
        for first, count, anchor, place in zip(
            firsts[keep].tolist(), counts[keep].tolist(), anchors[keep].view(np.int64).tolist(), at[firsts[keep]].tolist()
        ):
            yield anchor, start + first, place - first, count


def _block_rows(length: int, contents: bool):
    """Blocks with their contents, equal ones of a batch combined, or every block's place."""
    schema = pa.schema(
        [("anchor", pa.int64()), ("block", pa.int64()), ("before", pa.int32()), ("windows", pa.int32()),
         ("copies", pa.int32()), ("content", pa.binary())]
        if contents else [("block", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64())]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, seen = Rows(schema), {}
        for doc_id, text, shared in byte_rows(batches, "doc_id", "text", "shared"):
            for anchor, start, before, windows in _blocks(text, np.array(shared, np.int64).view(np.uint64), length):
                content = text[start : start + windows + length - 1]
                block = xxhash.xxh64_intdigest(content, before) - (1 << 63)
                if not contents:
                    out.add(block, doc_id, start)
                elif block in seen:
                    out.columns[4][seen[block]] += 1
                else:
                    seen[block] = len(out.columns[0])
                    out.add(anchor, block, before, windows, 1, content, size=len(content))
                if out.full():
                    seen = {}
                    yield out.take()
        yield out.take()

    return rows


def _repeated_windows(blocks: list[tuple[int, int, int, bytes]], length: int, reach: int) -> np.ndarray:
    """For distinct ``(before, windows, copies, content)`` blocks lined up at their
    anchors: which strings, by block and column of their start, occur in another block."""
    count, width = len(blocks), reach + length
    with tempfile.TemporaryFile() as scratch:
        for first in range(0, count, 4096):  # rows to columns, a slab at a time
            slab = np.full((min(4096, count - first), width), _ABSENT, np.uint8)
            for row, (before, _, _, content) in zip(slab, blocks[first : first + 4096]):
                row[reach - before : reach - before + len(content)] = np.frombuffer(content, np.uint8)
            scratch.write(np.ascontiguousarray(slab.T).tobytes())
        slabs = [(first, min(4096, count - first)) for first in range(0, count, 4096)]

        def column(k: int) -> np.ndarray:
            parts = []
            for first, rows in slabs:
                scratch.seek(first * width + k * rows)
                parts.append(np.frombuffer(scratch.read(rows), np.uint8))
            return np.concatenate(parts)

        found = np.zeros((reach + 1, count), bool)
        order = np.arange(count)
        # Column from which a block agrees with the one before it in the order.
        since = np.zeros(count, np.int32)
        for k in range(width):
            symbols = column(k)[order]
            moved = np.argsort(symbols, kind="stable")
            present = np.bincount(symbols, minlength=256)
            ends = np.cumsum(present)
            new = np.empty(count, np.int32)
            for symbol in np.flatnonzero(present):
                places = moved[ends[symbol] - present[symbol] : ends[symbol]]
                # Blocks now next to each other agree as far as all that lay between them.
                new[ends[symbol] - present[symbol]] = k + 1
                if len(places) > 1:
                    new[ends[symbol] - present[symbol] + 1 : ends[symbol]] = np.maximum.reduceat(
                        since[: places[-1] + 1], places[:-1] + 1
                    )
            order, since = order[moved], new
            if k >= length - 1:
                start = k - length + 1
                same = since <= start
                same[0] = False
                same[:-1] |= same[1:]
                found[start, order[same]] = True
    return found.T


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last position of every run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def _match_rows(length: int, together: int = 60_000):
    """Repeated strings of every block, as runs of starts, for blocks sorted by anchor.
    Several anchors are handled at once; one anchor is never split, so none may be crowded."""
    reach = length - min(ANCHOR_BYTES, length)
    schema = pa.schema([
        ("block", pa.int64()), ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
    ])

    def matched(held: dict[int, list]) -> pa.RecordBatch:
        flags = _repeated_windows(list(held.values()), length, reach)
        blocks, runs = [], []
        for (block, (before, windows, copies, _)), row in zip(held.items(), flags):
            own = [(0, windows - 1)] if copies > 1 else _runs(row[reach - before : reach - before + windows])
            if own:
                blocks.append(block)
                runs.append([{"first": a, "last": b} for a, b in own])
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((blocks, runs), schema)], schema=schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = {}, None
        for anchor, block, *values in byte_rows(batches, "anchor", "block", "before", "windows", "copies", "content"):
            if len(held) >= together and anchor != last:
                yield matched(held)
                held = {}
            if block in held:
                held[block][2] += values[2]
            else:
                held[block] = values
            last = anchor
        if held:
            yield matched(held)

    return rows


def _cut_rows(length: int):
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
        ("kept", pa.binary()),
    ])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Rows(schema)
        for doc_id, text, copied, spans in byte_rows(batches, "doc_id", "text", "copied", "spans"):
            if copied and len(text) >= length:
                spans = [{"first": 0, "last": len(text) - length}]
            end, kept, count = 0, [], 0
            for span in sorted(spans or (), key=lambda s: s["first"]):
                if span["first"] > end or not count:
                    kept.append(text[end : span["first"]])
                    count += 1
                end = max(end, span["last"] + length)
            left = b"".join(kept) + text[end:]
            out.add(doc_id, len(text), len(text) - len(left), count, left, size=len(left))
            if out.full():
                yield out.take()
        yield out.take()

    return rows


def remove_repeated_strings(docs: DataFrame, length: int = 200, most: int = 60_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (the
    unbroken runs of removed bytes) and ``kept``, the bytes that stay, joined.

    A text is its UTF-8 bytes. A byte goes if any string of ``length`` bytes covering it
    also starts anywhere else, in another document or the same one; no copy is spared.
    Strings are judged on the texts as given and never run from one document into the
    next. Empty, null and short texts lose nothing. Since cuts fall between bytes, what
    stays need not be valid UTF-8. Rows that repeat a doc_id count as copies. At most
    ``most`` blocks of one anchor meet in a task; the result does not depend on it.
    """
    texts = with_copies(identified(docs))
    first_copies = texts.where("not again").select("doc_id", "text")
    anchors = first_copies.mapInArrow(_anchor_rows(length), "anchor long, doc_id long, blocks long")
    marked = first_copies.join(_shared_anchors(anchors, most), "doc_id")
    matches = (
        marked.mapInArrow(
            _block_rows(length, contents=True),
            "anchor long, block long, before int, windows int, copies int, content binary",
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_match_rows(length), "block long, runs array<struct<first int, last int>>")
    )
    places = marked.mapInArrow(_block_rows(length, contents=False), "block long, doc_id long, start long")
    strings = marked.where(F.size("crowded") > 0).mapInArrow(
        _string_rows(length), "string long, proof long, doc_id long, starts array<int>"
    )
    again = strings.groupBy("string", "proof").agg(F.sum(F.size("starts")).alias("_n")).where("_n > 1").drop("_n")
    single = F.struct(F.lit(0).alias("first"), F.lit(0).alias("last"))
    run = F.col("run")
    spans = (
        places.join(matches, "block")
        .select("doc_id", "start", F.explode("runs").alias("run"))
        .union(join_counted(strings, again, ["string", "proof"]).select("doc_id", F.explode("starts"), single))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(
            (F.col("start") + run["first"]).alias("first"), (F.col("start") + run["last"]).alias("last")
        )).alias("spans"))
    )
    return (
        texts.join(spans, "doc_id", "left")
        .select("doc_id", "text", (F.col("copies") > 1).alias("copied"), "spans")
        .mapInArrow(_cut_rows(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
