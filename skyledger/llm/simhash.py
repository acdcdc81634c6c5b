"""Near-duplicate documents by SimHash fingerprints, found through shared bytes.

A 64-bit fingerprint has eight bytes. Two fingerprints that differ in at most four bits
agree in at least four bytes at their positions. One byte's posting list would hold a
256th of the corpus, so postings are kept for three positions at once: twenty such
triples are enough for every choice of four agreeing bytes to contain one. Pairs that
meet there tally their shared bytes, and those with enough of them compare bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.texts import Rows, byte_rows, identified, join_counted, stored

_A, _B, _C = (0, 1, 2), (3, 4, 5), (6, 7)
# Any four of the eight positions contain one of these triples.
TRIPLES = [_A, _B] + [(*pair, one) for x, y in ((_A, _B), (_B, _C), (_C, _A)) for pair in combinations(x, 2) for one in y]
# For each set of agreeing positions, the first triple inside it: a pair is taken there only.
_FIRST = [
    next((i for i, t in enumerate(TRIPLES) if all(mask >> p & 1 for p in t)), -1) for mask in range(256)
]
_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a text, as an unsigned number.

    A-Z are lower-cased and words are runs without ASCII white space. A bit is set if more
    than half of the XXH64 hashes of all runs of ``shingle`` words set it. A shorter text
    is one run; one without words has fingerprint 0.
    """
    text = b" ".join(text.lower().split())
    if not text:
        return 0
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(text)]
    last = max(len(starts) - shingle + 1, 1)
    hashes = np.array(
        [xxhash.xxh64_intdigest(text[a:b], seed) for a, b in zip(starts[:last], ends[min(shingle, len(ends)) - 1 :])],
        np.uint64,
    )
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256).ravel(), minlength=2048)
    bits = (counts.reshape(8, 256) @ _BITS).ravel() * 2 > len(hashes)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _fingerprint_rows(shingle: int):
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Rows(schema)
        for doc_id, text in byte_rows(batches, "doc_id", "text"):
            value = fingerprint(text, shingle)
            out.add(doc_id, value - (1 << 64) if value >> 63 else value)
            if out.full():
                yield out.take()
        yield out.take()

    return rows


def _byte(value: str, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most ``max_bits`` bits, each once,
    as their groups' smallest doc_ids ``a`` and ``b``."""
    keys = F.array(*[
        (F.lit(i) * (1 << 24) + _byte("fingerprint", t[0]) * 65536 + _byte("fingerprint", t[1]) * 256 + _byte("fingerprint", t[2]))
        for i, t in enumerate(TRIPLES)
    ])
    postings = prints.select(F.explode(keys).alias("key"), "fingerprint", "first")
    left = postings.select("key", F.col("fingerprint").alias("f"), F.col("first").alias("a"))
    right = postings.select(F.col("key").alias("key_r"), F.col("fingerprint").alias("g"), F.col("first").alias("b"))
    shared = sum(
        (F.when(_byte("f", p) == _byte("g", p), F.lit(1 << p)).otherwise(F.lit(0)) for p in range(1, 8)),
        F.when(_byte("f", 0) == _byte("g", 0), F.lit(1)).otherwise(F.lit(0)),
    )
    return left.join(
        right,
        (F.col("key") == F.col("key_r"))
        & (F.col("a") < F.col("b"))
        & (F.bit_count(shared) >= 8 - max_bits)
        & (F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= max_bits)
        & (F.get(F.lit(_FIRST), shared) == F.shiftright("key", 24)),
    ).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and
    ``component_id``, the smallest doc_id that links of at most ``max_bits`` differing
    bits lead to, its own included.

    ``max_bits`` is 4 at most. Null texts and texts without words have fingerprint 0 and
    link like any other. Documents with equal fingerprints are one node of the graph, so
    a group of copies costs no pairs.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")
    prints = stored(
        identified(docs).mapInArrow(_fingerprint_rows(shingle), "doc_id long, fingerprint long"), "fingerprints"
    )
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = nodes.join(
        connected_components(_links(nodes, max_bits)), F.col("first") == F.col("node"), "left"
    ).select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return join_counted(prints, groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
