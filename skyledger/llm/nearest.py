"""Exact top-k search by inner product without random access to the lists.

Every component of the vectors is a list that can be read from its best end only. Having
read all lists to some depth, what a vector has shown gives its exact part of the score,
and the last value read bounds what it has not shown: from above, since nothing better
follows, and from below by the list's worst value. Reading stops for a query when fewer
vectors than a small share can still reach the k-th best lower bound; only those are
scored in full. The lists of a block of vectors are read by blocks of queries at once, as
matrix products of what is known at that depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEPTHS = (0.25, 0.5)  # shares of every list read before the whole of it
_OPEN = 0.1  # share of a block that may be left for scoring in full


def _blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Packs (``vec_id``, ``v`` array<bigint>) into blocks of about ``rows`` vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held = [], []

        def block() -> pa.RecordBatch:
            width = max(map(len, held))
            packed = np.zeros((len(held), width), np.int64)
            for row, v in zip(packed, held):
                row[: len(v)] = v
            return pa.RecordBatch.from_pydict({
                "ids": pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                "width": pa.array([width], pa.int32()),
                "vectors": pa.array([packed.tobytes()], pa.binary()),
            })

        for batch in batches:
            for vec_id, v in zip(batch.column("vec_id").to_pylist(), batch.column("v").to_pylist()):
                ids.append(vec_id)
                held.append(v)
                if len(ids) == rows:
                    yield block()
                    ids, held = [], []
        if ids:
            yield block()

    return vectors.mapInArrow(pack, "ids binary, width int, vectors binary").select(
        F.struct("ids", "width", "vectors").alias(name)
    )


def _unpack(block: dict) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(block["ids"], np.int64),
        np.frombuffer(block["vectors"], np.int64).reshape(-1, block["width"]),
    )


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """``(query_id, vec_ids, scores)`` with each query's ``k`` best of a block, itself left
    out. All values are integers."""
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * max(vectors.shape[1], 1)
    # The smallest type in which every partial score is exact.
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    up, down, x = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind), vectors.astype(kind)
    ranked = np.sort(x, axis=0)
    worst, best = ranked[0], ranked[-1]
    own = query_ids[:, None] == ids[None, :]
    k = min(k, len(ids))
    waiting = np.arange(len(queries))
    for depth in DEPTHS:
        if not len(waiting):
            return
        last = min(int(depth * len(ids)), len(ids) - 1)
        high, low = ranked[len(ids) - 1 - last], ranked[last]
        a, b = up[waiting], down[waiting]
        lower = a @ np.where(x >= high, x, worst).T + b @ np.where(x <= low, x, best).T
        lower[own[waiting]] = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
        bar = np.partition(lower, len(ids) - k, axis=1)[:, len(ids) - k]
        upper = a @ np.where(x >= high, x, high).T + b @ np.where(x <= low, x, low).T
        qualify = (upper >= bar[:, None]) & ~own[waiting]
        done = qualify.sum(axis=1) <= max(_OPEN * len(ids), 2 * k)
        for i in np.flatnonzero(done):
            rows = np.flatnonzero(qualify[i])
            yield from _ranked(query_ids[waiting[i]], x[rows] @ queries[waiting[i]].astype(kind), ids[rows], k)
        waiting = waiting[~done]
    if len(waiting):
        scores = queries[waiting].astype(kind) @ x.T
        for i, row in zip(waiting, scores):
            others = np.flatnonzero(~own[i])
            if k < len(others):
                bar = np.partition(row[others], len(others) - k)[len(others) - k]
                others = others[row[others] >= bar]
            yield from _ranked(query_ids[i], row[others], ids[others], k)


def _ranked(query_id: int, scores: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    order = np.lexsort((ids, -scores))[:k]
    if len(order):
        yield int(query_id), ids[order], scores[order].astype(np.int64)


def _search_rows(k: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, c in zip(batch.column("queries"), batch.column("vectors")):
                (query_ids, queries), (ids, vectors) = _unpack(q.as_py()), _unpack(c.as_py())
                width = max(queries.shape[1], vectors.shape[1])
                queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
                found = list(best_in_block(queries, query_ids, vectors, ids, k))
                if found:
                    yield pa.RecordBatch.from_pydict({
                        "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                        "vec_id": np.concatenate([f[1] for f in found]),
                        "score": np.concatenate([f[2] for f in found]),
                    })

    return rows


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 20, query_rows: int = 1024, vector_rows: int = 8192
) -> DataFrame:
    """For every query its ``k`` highest inner products with other vectors: ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score``; ties go to the smaller vec_id.

    Both inputs have ``vec_id`` and ``v``, an array of integers; a query never meets the
    vector of its own id. Rows with a null id, a null array or a null component take no
    part, and a shorter vector counts as padded with zeros. Query rows that repeat an id count
    once, by the greatest array; repeated rows of ``vectors`` are ranked each. Every block of queries meets
    every block of vectors once, and only ``k`` rows per query and block are shuffled.
    """
    usable = F.col("vec_id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", F.isnull)
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("v").cast("array<long>").alias("v")]
    asked = queries.where(usable).select(columns).groupBy("vec_id").agg(F.max("v").alias("v"))
    pairs = _blocks(asked, query_rows, "queries").crossJoin(
        _blocks(vectors.where(usable).select(columns), vector_rows, "vectors")
    )
    found = pairs.mapInArrow(_search_rows(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def whole_components(embedding: str, scale: int = 64):
    """floor(scale * x) of every component, in double precision; null if a component is
    null or not finite."""
    x = F.col(embedding).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))
    return F.when(finite, F.transform(x, lambda c: F.floor(c * scale).cast("long")))
