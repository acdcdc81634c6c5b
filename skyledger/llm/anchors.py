"""Anchors: short runs of units, chosen by content, that every long repeat must share.

A text is a sequence of units (words or bytes). Of all runs of ``gram`` units inside a
window of ``length`` units, the one with the smallest hash is the window's anchor. Equal
windows have equal anchors at the same offset, whatever surrounds them, so a window can
only be repeated if its anchor is. Only about one unit in ``(length - gram) / 2`` is an
anchor, which makes them cheap to shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.texts import join_counted

# The position of a run is kept in the low bits of its rank, so texts are read in parts.
_LOW = np.uint64((1 << 20) - 1)
PART = 1 << 18

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring runs from their hashes."""
    out = left[: len(right)] * _A
    out ^= out >> np.uint64(29)
    out += right[: len(out)]
    out *= _B
    out ^= out >> np.uint64(32)
    return out


def run_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of every run of ``length`` unit hashes, by doubling."""
    out, done, size, runs = None, 0, 1, units
    while True:
        if length & size:
            out = runs if out is None else _pair(out, runs[done:])
            done += size
        if done == length:
            return out
        runs = _pair(runs, runs[size:])
        size *= 2


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    count, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:count], values[width - size : width - size + count])


def anchored_parts(units: np.ndarray, length: int, gram: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For consecutive parts of a text: the first window's position, each window's anchor
    position (within the part; the leftmost if several are smallest), and the hashes of
    the part's short runs."""
    for start in range(0, len(units) - length + 1, PART):
        grams = run_hashes(units[start : start + PART + length - 1], gram)
        ranks = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
        at = (_sliding_minimum(ranks, length - gram + 1) & _LOW).astype(np.int64)
        yield start, at, grams


def at_most_twice(anchors: np.ndarray) -> np.ndarray:
    """A document's anchors, each once or twice: two tell that one is repeated, so a line
    that fills a document costs no more than that."""
    values, counts = np.unique(anchors, return_counts=True)
    return np.repeat(values, np.minimum(counts, 2))


def shared_anchors(anchors: DataFrame) -> DataFrame:
    """From one row (``anchor``, ``doc_id``) per anchor: for each document, the anchors
    that occur more than once anywhere (``shared``).

    Counting combines rows before the shuffle, and the join back deals a very common
    anchor out over several tasks.
    """
    repeated = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("anchor")
    return join_counted(anchors, repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared"))
