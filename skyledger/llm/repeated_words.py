"""Removal of repeated word passages through a compacted De Bruijn graph.

Edges of the graph are runs of ``window`` words. An edge that occurs again is traced to
its first document; consecutive edges of a document that lead on together form unbranched
paths, which compact into spans of the source text. Every word of such a span has an
earlier copy, so it goes; the earliest copy stays.

1. Exact copies of whole texts are set aside: only the first copy enters the graph.
2. Anchors (see ``anchors``) show which edges can be repeated at all; only those are
   built, which leaves most of the corpus out of the shuffle.
3. Edges are counted and joined with their first document. A 64-bit hash and 32 bits of an
   independent one stand for an edge's words: the first alone would meet by chance millions
   of times in a corpus of 10^13 words, both together less than once in a thousand such corpora.
4. The repeated edges of each document are compacted into spans and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.anchors import anchored_parts, at_most_twice, run_hashes, shared_anchors
from skyledger.llm.texts import Rows, byte_rows, identified, join_counted, merged, with_copies

ANCHOR_WORDS = 8


def _word_hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of every word."""
    both = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2)
    return np.ascontiguousarray(both[:, 0]), np.ascontiguousarray(both[:, 1])


def _anchor_rows(window: int):
    schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, text in byte_rows(batches, "doc_id", "text"):
            words = text.split()
            if len(words) >= window:
                for _, at, grams in anchored_parts(_word_hashes(words)[0], window, min(ANCHOR_WORDS, window)):
                    anchors = at_most_twice(grams[np.unique(at)]).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchors), pa.array(np.full(len(anchors), doc_id))], schema=schema
                    )

    return lambda batches: merged(found(batches))


def _edge_rows(window: int):
    schema = pa.schema([
        ("edge", pa.int64()), ("proof", pa.int32()), ("doc_id", pa.int64()), ("position", pa.int32()),
        ("later", pa.list_(pa.int32())),
    ])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, text, shared in byte_rows(batches, "doc_id", "text", "shared"):
            units, others = _word_hashes(text.split())
            shared = np.array(shared, np.int64).view(np.uint64)
            positions = np.concatenate([
                start + np.flatnonzero(np.isin(grams, shared)[at])
                for start, at, grams in anchored_parts(units, window, min(ANCHOR_WORDS, window))
            ])
            edges = run_hashes(units, window)[positions].view(np.int64)
            order = np.argsort(edges, kind="stable")
            edges, positions = edges[order], positions[order]
            first = np.flatnonzero(np.concatenate([[True], edges[1:] != edges[:-1]]))
            # Further occurrences in the same document travel with its first one.
            ends = np.append(first[1:], len(edges))
            later = pa.array([positions[a + 1 : b] if b > a + 1 else None for a, b in zip(first, ends)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(edges[first]), pa.array(run_hashes(others, window)[positions[first]].astype(np.uint32).view(np.int32)),
                 pa.array(np.full(len(first), doc_id)), pa.array(positions[first].astype(np.int32)), later],
                schema=schema,
            )

    return lambda batches: merged(found(batches))


def _cut_rows(window: int, keep_layout: bool):
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())
    ])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, start = Rows(schema), 0

            def taken() -> pa.RecordBatch:
                done = out.take()
                carried = batch.column("carried").slice(start, done.num_rows)
                return pa.RecordBatch.from_arrays([*done.columns, carried], names=[*schema.names, "carried"])

            for doc_id, text, again, spans in byte_rows([batch], "doc_id", "text", "again", "spans"):
                words = text.split()
                kept = words
                if again and len(words) >= window:
                    kept = []
                elif spans:
                    end, kept = 0, []
                    for span in sorted(spans, key=lambda s: s["first"]):
                        kept += words[end : span["first"]]
                        end = max(end, span["last"] + window)
                    kept += words[end:]
                left = text if keep_layout and len(kept) == len(words) else b" ".join(kept)
                out.add(doc_id, len(words), len(words) - len(kept), left, size=len(text))
                if out.full():
                    done = taken()
                    start += done.num_rows
                    yield done
            yield taken()

    return rows


def _paths(removed: DataFrame) -> DataFrame:
    """Compacts a document's repeated edges: one span per unbroken path of consecutive
    positions, from the ``first`` to the ``last`` edge."""
    edges = removed.groupBy("doc_id").agg(F.array_sort(F.collect_set("position")).alias("p"))
    starts = F.filter("p", lambda x, i: (i == 0) | (F.get("p", i - 1) != x - 1))
    ends = F.filter("p", lambda x, i: (i == F.size("p") - 1) | (F.get("p", i + 1) != x + 1))
    return edges.select("doc_id", F.arrays_zip(starts.alias("first"), ends.alias("last")).alias("spans"))


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, keep_layout: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    words that stay, joined by single spaces; with ``keep_layout`` a text that loses
    nothing is returned as it is. The columns of ``docs`` named in ``carry`` come along as the
    fields of a struct ``carried``, so that texts need not be joined with them again.

    Words are separated by ASCII white space and compared as they are. A word goes if any
    run of ``window`` words covering it also starts earlier: in a document with a smaller
    doc_id, or further up in the same one. Runs are judged on the texts as given, so the
    earliest copy of a passage always stays whole. Empty, null and short texts lose
    nothing. Rows that repeat a doc_id count as one document.
    """
    carried = F.struct(*(F.col(c) for c in carry)) if carry else F.lit(None).cast("boolean")
    texts = with_copies(identified(docs, carried=carried))
    # All columns stay in every branch, so that all of them read the same shuffled texts.
    first_copies = texts.where("not again").select("doc_id", "text", "carried")
    anchors = first_copies.mapInArrow(_anchor_rows(window), "anchor long, doc_id long")
    edges = first_copies.join(shared_anchors(anchors), "doc_id").mapInArrow(
        _edge_rows(window), "edge long, proof int, doc_id long, position int, later array<int>"
    )
    sources = (
        edges.groupBy("edge", "proof")
        .agg(F.min("doc_id").alias("source"), F.count(F.lit(1)).alias("_n"), F.max(F.col("later").isNotNull()).alias("_again"))
        .where("_n > 1 or _again")
        .select("edge", "proof", "source")
    )
    here = F.when(F.col("doc_id") != F.col("source"), F.array("position")).otherwise(F.array().cast("array<int>"))
    removed = join_counted(edges, sources, ["edge", "proof"]).where("doc_id != source or later is not null").select(
        "doc_id", F.explode(F.concat(here, F.coalesce("later", F.array().cast("array<int>")))).alias("position")
    )
    cut = StructType.fromDDL("doc_id long, n_words long, n_removed long, kept string")
    cut = cut.add("carried", texts.schema["carried"].dataType)
    rows = (
        texts.join(_paths(removed), "doc_id", "left")
        .select("doc_id", "text", "again", "spans", "carried")
        .mapInArrow(_cut_rows(window, keep_layout), cut)
    )
    return rows if carry else rows.drop("carried")
