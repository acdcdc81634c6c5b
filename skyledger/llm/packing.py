"""Packing documents into training sequences of fixed length.

Documents are cut every ``window`` tokens; what matters then is how the shorter ends fit
together. That depends on their lengths alone, so the plan is made from the histogram of
lengths: shallow combinations (two or three lengths) that fill a window exactly are
weighted by non-negative least squares so that they use up the histogram, the weights are
rounded down, and a greedy pass packs what is left, largest pieces first. The plan grows
with the window, never with the corpus; every piece finds its place in it by its rank
among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.texts import identified, merged, stored
from skyledger.llm.tokens import byte_level_encoder

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, nth long"


def _piece_rows(tokenizer: str, window: int, end_id: int):
    schema = pa.schema([
        *((n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")),
        ("part", pa.int32()), ("nth", pa.int64()),
    ])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = byte_level_encoder(tokenizer), TaskContext.get().partitionId()
        seen = [0] * (window + 1)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encode(text), end_id).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    out.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), part, seen[len(piece)]))
                    seen[len(piece)] += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return lambda batches: merged(rows(batches))


def filling_combinations(window: int) -> np.ndarray:
    """Every two or three lengths that sum to ``window``, in falling order; 0 for none."""
    a, b = np.meshgrid(np.arange(1, window), np.arange(0, window), indexing="ij")
    c = window - a - b
    keep = (a >= c) & (c >= b)
    return np.stack([a[keep], c[keep], b[keep]], axis=1)


def non_negative_weights(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Weights >= 0 of the combinations that minimise the squared difference between the
    lengths they use and the histogram, by the active-set method.

    Combinations enter one at a time, the one that helps most first; the inverse of the
    normal matrix is extended and reduced with them instead of solved anew.
    """
    target = histogram.astype(float)
    target[0] = 0.0
    weights = np.zeros(len(combinations))
    barred = np.zeros(len(combinations), bool)
    limit = len(histogram)
    columns, chosen, inverse = np.zeros((limit, limit)), [], np.zeros((limit, limit))
    used = np.zeros(len(histogram))
    tolerance = 1e-7 * max(target.max(), 1.0)

    def column(j: int) -> np.ndarray:
        out = np.bincount(combinations[j], minlength=len(histogram)).astype(float)
        out[0] = 0.0
        return out

    for _ in range(3 * limit):
        rest = target - used
        rest[0] = 0.0
        gain = rest[combinations].sum(axis=1)
        gain[barred] = 0.0
        gain[chosen] = 0.0
        best = int(gain.argmax())
        if gain[best] <= tolerance or len(chosen) == limit:
            break
        new, n = column(best), len(chosen)
        shared = columns[:n] @ new
        solved = inverse[:n, :n] @ shared
        own = new @ new - shared @ solved
        if own < 1e-9:  # a mixture of those chosen already
            barred[best] = True
            continue
        inverse[:n, :n] += np.outer(solved, solved) / own
        inverse[n, :n] = inverse[:n, n] = -solved / own
        inverse[n, n] = 1 / own
        columns[n] = new
        chosen.append(best)
        while chosen:
            n = len(chosen)
            now, wanted = weights[chosen], inverse[:n, :n] @ (columns[:n] @ target)
            low = wanted <= 1e-12
            if not low.any():
                weights[chosen] = wanted
                break
            step = np.min(now[low] / np.maximum(now[low] - wanted[low], 1e-300))
            now = now + step * (wanted - now)
            weights[chosen] = now
            out = int(np.argmin(np.where(low, now, np.inf)))
            weights[chosen[out]] = 0.0
            barred[chosen[out]] |= chosen[out] == best
            keep = [i for i in range(n) if i != out]
            inverse[: n - 1, : n - 1] = inverse[np.ix_(keep, keep)] - np.outer(inverse[keep, out], inverse[out, keep]) / inverse[out, out]
            columns[: n - 1] = columns[keep]
            del chosen[out]
        used = columns[: len(chosen)].T @ weights[chosen]
    return weights


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, repeats)`` of the sequences that hold every piece of a histogram
    indexed by length; its last index is the window."""
    window, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    combinations = filling_combinations(window)
    combinations = combinations[np.all((left[combinations] > 0) | (combinations == 0), axis=1)]
    if len(combinations):
        repeats = np.floor(non_negative_weights(combinations, left) + 1e-6).astype(np.int64)
        for j in np.flatnonzero(repeats):
            lengths = tuple(int(x) for x in combinations[j] if x)
            count = min(int(repeats[j]), *(int(left[x]) // lengths.count(x) for x in lengths))
            if count:
                plan.append((lengths, count))
                for x in lengths:
                    left[x] -= count
    while left.any():
        lengths, room = [], window
        while room:
            free = left[: room + 1].copy()
            for x in lengths:
                if x <= room:
                    free[x] -= 1
            fits = np.flatnonzero(free[1:] > 0)
            if not len(fits):
                break
            lengths.append(int(fits[-1]) + 1)
            room -= lengths[-1]
        count = min(int(left[x]) // lengths.count(x) for x in lengths)
        plan.append((tuple(lengths), count))
        for x in lengths:
            left[x] -= count
    return plan


def _place_rows(plan: list[tuple[tuple[int, ...], int]]):
    """Gives each piece the slot of the plan that its rank among its length falls into."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    next_rank: dict[int, int] = {}
    sequence = 0
    for lengths, repeats in plan:
        offset = 0
        for x in lengths:
            slots.setdefault(x, []).append((next_rank.get(x, 0), sequence, offset))
            next_rank[x] = next_rank.get(x, 0) + repeats
            offset += x
        sequence += repeats
    tables = {x: np.array(s, np.int64).T for x, s in slots.items()}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("length", "rank"))
            sequences, offsets = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
            order = np.argsort(lengths, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else ():
                from_rank, first, offset = tables[int(lengths[own[0]])]
                slot = np.searchsorted(from_rank, ranks[own], side="right") - 1
                sequences[own] = first[slot] + ranks[own] - from_rank[slot]
                offsets[own] = offset[slot]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(sequences), pa.array(offsets)],
                names=[*names, "sequence_id", "offset"],
            )

    return rows


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``ids_crc32`` (checksum of its ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens``, and its place: ``sequence_id`` and ``offset``.

    A document is its ids by the byte-level BPE file ``tokenizer``, then ``end_id``; a null
    or empty text is ``end_id`` alone. Every id lies in exactly one piece, and the pieces
    of a sequence follow each other from offset 0 without gaps.
    """
    pieces = stored(identified(docs).mapInArrow(_piece_rows(tokenizer, window, end_id), _PIECE), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    histogram = np.zeros(window + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        histogram[row["length"]] = row["n"]
    return (
        pieces.join(before, ["length", "part"])
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("before") + F.col("nth")).alias("rank"))
        .mapInArrow(
            _place_rows(packing_plan(histogram)),
            "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
        )
    )
