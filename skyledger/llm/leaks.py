"""Benchmark items that leak into a corpus, found with spaced seeds.

A seed is a mask over consecutive words that reads some positions and ignores the rest,
so a changed word in an ignored position does not hide a copied passage. The hashed seeds
of the benchmark are joined with those of the corpus; around every hit, item and document
are laid over each other and compared word by word.

A bitmap of the benchmark's seeds keeps nearly all seeds of the corpus out of that join.
Its size is fixed, and it is all that passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.texts import Rows, byte_rows, identified, stored

# 1 reads a word, 0 ignores it. Together they find every run of 13 words or more, from one
# equal word to another, of which four in five are equal.
MASKS = ("1101111", "1100010111", "111100100001")
# The same for shorter runs, of 7 to 12 words.
SHORT_MASKS = ("11011", "1111")
_LONG, _SHORTEST = 13, 7

_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FILTER_BITS = 26
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def _words(text: bytes) -> np.ndarray:
    """Hashes of the words of a text: runs of letters and digits, lower-cased."""
    found = _WORD.findall(text.decode("utf-8", "replace").lower())
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    count = len(words) - len(mask) + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, len(mask), np.uint64)
    for i, (bit, by) in enumerate(zip(mask, _MULTIPLIERS)):
        if bit == "1":
            out += words[i : i + count] * by
    return out ^ out >> np.uint64(31)


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = Rows(pa.schema([("item_id", pa.int64()), ("words", pa.binary())]))
    for item_id, text in byte_rows(batches, "doc_id", "text"):
        words = _words(text)
        if len(words) >= _SHORTEST:
            out.add(item_id, words.tobytes(), size=8 * len(words))
        if out.full():
            yield out.take()
    yield out.take()


def _item_seeds(least: int):
    schema = pa.schema([("seed", pa.int64()), ("mask", pa.string()), ("item", pa.int64()), ("size", pa.int64()), ("place", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Rows(schema)
        for item, packed in byte_rows(batches, "item", "words"):
            words = np.frombuffer(packed, np.uint64)
            for mask in MASKS if min(least, len(words)) >= _LONG else SHORT_MASKS:
                for place, seed in enumerate(_seeds(words, mask).view(np.int64).tolist()):
                    out.add(seed, mask, item, len(words), place)
                    if out.full():
                        yield out.take()
        yield out.take()

    return rows


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """Bitmap of the low bits of all seeds, of at most 2 ** ``_FILTER_BITS`` bits."""
    low = F.col("seed").bitwiseAND((1 << _FILTER_BITS) - 1)
    flags = seeds.select(F.shiftright(low, 6).alias("slot"), F.expr("shiftleft(1L, cast(seed & 63 as int))").alias("flag"))
    found = flags.groupBy("slot").agg(F.bit_or("flag").alias("flags")).toArrow()
    bitmap = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    bitmap[found["slot"].to_numpy()] = found["flags"].to_numpy()
    return bitmap.view(np.uint64)


def _document_seeds(masks: list[str], bitmap: Broadcast):
    schema = pa.schema([("doc_id", pa.int64()), ("seed", pa.int64()), ("at", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags, out = bitmap.value, Rows(schema)
        for doc_id, text in byte_rows(batches, "doc_id", "text"):
            words = _words(text)
            for mask in masks:
                seeds = _seeds(words, mask)
                low = seeds & np.uint64((1 << _FILTER_BITS) - 1)
                known = flags[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63)) & np.uint64(1)
                for at in np.flatnonzero(known).tolist():
                    out.add(doc_id, int(seeds[at].view(np.int64)), at)
                    if out.full():
                        yield out.take()
        yield out.take()

    return rows


def _sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of a document that lie under an item, for each hit."""
    out = Rows(pa.schema([("doc_id", pa.int64()), ("item", pa.int64()), ("offset", pa.int64()), ("section", pa.binary())]))
    for doc_id, text, hits in byte_rows(batches, "doc_id", "text", "hits"):
        words = _words(text)
        for hit in hits:
            section = words[max(0, hit["offset"]) : max(0, hit["offset"] + hit["size"])]
            out.add(doc_id, hit["item"], hit["offset"], section.tobytes(), size=8 * len(section))
            if out.full():
                yield out.take()
    yield out.take()


def _overlap(item: np.ndarray, words: np.ndarray, offset: int, least: int, share: float) -> tuple[int, int, int] | None:
    """The longest run of at least ``least`` words, from one equal pair to another, of which
    ``share`` are equal: ``(equal words, start in the document, length)``."""
    first = max(0, -offset)
    count = min(len(item), len(words) - offset) - first
    if count < least:
        return None
    same = item[first : first + count] == words[offset + first : offset + first + count]
    # A run is good when its sum of (equal - share) is not negative.
    sums = np.concatenate([[0.0], np.cumsum(same - share)])
    places = np.flatnonzero(same)
    best = None
    for a in places:
        ends = places[(places >= a + least - 1) & (sums[places + 1] - sums[a] >= -1e-9)]
        if len(ends) and (best is None or ends[-1] - a + 1 > best[2]):
            b = int(ends[-1])
            best = (int(same[a : b + 1].sum()), int(offset + first + a), b - int(a) + 1)
    return best


def _leak_rows(least: int, share: float):
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "item_id", "start", "length", "equal")])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Rows(schema)
        for doc_id, item_id, offset, section, packed in byte_rows(batches, "doc_id", "item_id", "offset", "section", "words"):
            item, words = np.frombuffer(packed, np.uint64), np.frombuffer(section, np.uint64)
            found = _overlap(item, words, min(offset, 0), min(least, len(item)), share)
            if found:
                equal, start, length = found
                out.add(doc_id, item_id, max(offset, 0) + start, length, equal)
            if out.full():
                yield out.take()
        yield out.take()

    return rows


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: int = 13, share: float = 0.8) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, the
    overlap's ``start`` (words before it) and ``length`` in words, and how many are
    ``equal``.

    An overlap has at least ``least`` words, or the whole item if that is shorter, and starts
    and ends with an equal word; ``share`` of its words agree position by position. The
    longest one is reported, over all rows that repeat a doc_id or item_id. Words are
    letters and digits without regard to case; punctuation of any script parts them. At a
    ``share`` below 0.8 some overlaps may be missed. Items of fewer than seven words are too
    short to tell and match nothing, as do null texts.
    """
    texts, spark = identified(docs), docs.sparkSession
    items = identified(benchmark, "item_id").mapInArrow(_item_rows, "item_id long, words binary").distinct()
    items = stored(items.withColumn("item", F.xxhash64("item_id", "words")), "benchmark-items")
    seed_columns = "seed long, mask string, item long, size long, place long"
    seeds = stored(items.select("item", "words").mapInArrow(_item_seeds(least), seed_columns), "benchmark-seeds")
    masks = sorted(r["mask"] for r in seeds.select("mask").distinct().collect())
    scan = _document_seeds(masks, spark.sparkContext.broadcast(_seed_filter(seeds)))
    met = texts.mapInArrow(scan, "doc_id long, seed long, at long").join(seeds, "seed")
    hit = F.struct("item", "size", (F.col("at") - F.col("place")).alias("offset"))
    # Written first, so that Spark knows how few documents have hits when it reads texts again.
    hits = stored(met.groupBy("doc_id").agg(F.collect_set(hit).alias("hits")), "benchmark-hits")
    sections = texts.join(hits, "doc_id").mapInArrow(_sections, "doc_id long, item long, offset long, section binary")
    found = sections.join(items, "item").select("doc_id", "item_id", "offset", "section", "words").mapInArrow(
        _leak_rows(least, share), "doc_id long, item_id long, start long, length long, equal long"
    )
    longest = F.max(F.struct("length", "equal", (-F.col("start")).alias("before"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(longest).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.length", "best.equal"
    )
