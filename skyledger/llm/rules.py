"""Quality rules: counts that expose junk, and how much a text reads like trusted ones.

The second part compares two multinomials over hashed word n-grams, one of the trusted
documents and one of the whole corpus. A text's score is the mean of
log(trusted share / corpus share) over its words and word pairs, so long and short texts
are judged alike. The decision is a fixed limit, never a draw: the same tables always
keep the same documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.anchors import run_hashes
from skyledger.llm.texts import byte_rows, identified

BUCKETS = 1 << 16  # hashed n-grams; what the driver gathers never exceeds this many rows
TRUSTED = 20_000  # most trusted documents that the target is learnt from
FLOOR = -0.1  # lowest mean log ratio of a text that stays
PRIOR = 10  # occurrences that every n-gram is given beforehand
REPEAT = 8  # words in a run that must not come twice
SYMBOLS = b"#*$%&|<>"

_UNIT = 1_000_000  # ratios are whole millionths, so that sums don't depend on their order
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
    ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("score", pa.float64()), ("likely", pa.bool_()),
])


def _word_hashes(text: bytes, piece: int = 1 << 22) -> np.ndarray:
    """A hash of every word. Long texts are split piece by piece, which bounds memory."""
    out, start = [], 0
    while start < len(text):
        cut = _SPACE.search(text, start + piece)
        end = cut.start() if cut else len(text)
        words = text[start:end].split()
        out.append(np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64))
        start = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _groups(rows: Iterator[tuple], size: int = 4_000_000) -> Iterator[tuple]:
    """Rows gathered until their texts reach ``size`` bytes: the columns of each group, the
    hashes of its words one after another, and the bounds of each text among them."""
    held, held_size = [], 0

    def group():
        columns = list(zip(*held))
        hashes = [_word_hashes(text) for text in columns[1]]
        return columns, np.concatenate(hashes), np.cumsum([0] + [len(h) for h in hashes])

    for row in rows:
        held.append(row)
        held_size += len(row[1])
        if held_size >= size or len(held) >= 20_000:
            yield group()
            held, held_size = [], 0
    if held:
        yield group()


def _grams(words: np.ndarray, bounds: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and of all word pairs, and which pairs lie within one text."""
    pairs = run_hashes(words, 2) if len(words) > 1 else words[:0]
    within = np.ones(len(words) + 1, bool)
    within[bounds] = False  # a pair that starts at i needs i + 1 in the same text
    within = within[1 : len(pairs) + 1]
    size = np.uint64(buckets)
    return (words % size).astype(np.int64), (pairs % size).astype(np.int64), within


def _count_rows(buckets: int):
    schema = pa.schema([("bucket", pa.int32()), ("corpus", pa.int64()), ("trusted", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, trusted = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for columns, words, bounds in _groups(byte_rows(batches, "doc_id", "text", "trusted")):
            chosen = np.repeat(np.array(columns[2], bool), np.diff(bounds))
            single, pairs, within = _grams(words, bounds, buckets)
            corpus += np.bincount(single, minlength=buckets) + np.bincount(pairs[within], minlength=buckets)
            within &= chosen[: len(pairs)]
            trusted += np.bincount(single[chosen], minlength=buckets) + np.bincount(pairs[within], minlength=buckets)
        seen = np.flatnonzero(corpus)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), pa.array(corpus[seen]), pa.array(trusted[seen])], schema=schema
        )

    return count


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, most: int = TRUSTED) -> np.ndarray:
    """log(share among trusted documents / share in the corpus) of every n-gram bucket, in
    millionths. The corpus is all of ``docs``; of those in ``trusted``, at most ``most``
    count, chosen by a hash of their doc_id. So few are sent to every task, and no text is
    shuffled. To both sides PRIOR occurrences are added, so an n-gram too rare to tell
    counts little. Without trusted documents all ratios are 0."""
    marks = trusted.where("doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    marks = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("trusted", F.lit(True))
    texts = identified(docs).join(F.broadcast(marks), "doc_id", "left")
    counts = (
        texts.select("doc_id", "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(_count_rows(buckets), "bucket int, corpus long, trusted long")
        .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
        .toArrow()
    )
    corpus, chosen = np.zeros(buckets), np.zeros(buckets)
    bucket = counts["bucket"].to_numpy()
    corpus[bucket], chosen[bucket] = counts["corpus"].to_numpy(), counts["trusted"].to_numpy()
    expected = corpus * (chosen.sum() / max(corpus.sum(), 1))
    return np.rint(_UNIT * np.log((chosen + PRIOR) / (expected + PRIOR))).astype(np.int64)


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each text's bounds."""
    upto = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(upto[np.minimum(bounds, len(values))])


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, its words inside runs of REPEAT words that it holds twice or more."""
    if len(words) < REPEAT:
        return np.zeros(len(bounds) - 1, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(text[: len(words) - REPEAT + 1] == text[REPEAT - 1 :])
    runs = run_hashes(words, REPEAT)[starts] ^ (text[starts].astype(np.uint64) * _MIX)
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = starts[np.isin(runs, again)]
    edges[repeated] += 1
    edges[repeated + REPEAT] -= 1
    return _per_text(np.cumsum(edges[:-1]) > 0, bounds)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _letters(text: bytes) -> int:
    """Code points outside ASCII white space."""
    units = np.frombuffer(text, np.uint8)
    return int(np.count_nonzero((units & 0xC0) != 0x80) - np.count_nonzero((units == 32) | ((units >= 9) & (units <= 13))))


def _judge_rows(ratios: np.ndarray, floor: float):
    limit = round(floor * _UNIT)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, texts), words, bounds in _groups(byte_rows(batches, "doc_id", "text")):
            single, pairs, within = _grams(words, bounds, len(ratios))
            total = _per_text(ratios[single], bounds) + _per_text(np.where(within, ratios[pairs], 0), bounds)
            n_words = np.diff(bounds)
            n_grams = np.maximum(2 * n_words - 1, 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(n_words), pa.array([_letters(t) for t in texts], pa.int64()),
                pa.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], pa.int64()),
                pa.array([_repeated_lines(t) if b"\n" in t else 0 for t in texts], pa.int64()),
                pa.array(_repeated_words(words, bounds)), pa.array(total / n_grams / _UNIT),
                pa.array(total >= limit * n_grams),
            ], schema=_SCHEMA)

    return judge


def apply_quality_rules(
    docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, most: int = TRUSTED, floor: float = FLOOR
) -> DataFrame:
    """One row per row of ``docs`` that has a doc_id: its counts, its ``score`` and whether
    it is ``kept``. ``trusted`` lists the doc_id of documents known to be good, of which at
    most ``most`` are read.

    Words are runs without ASCII white space. ``word_chars`` are their code points,
    ``n_symbols`` the characters ``# * $ % & | < >``, ``n_dup_lines`` the lines with a word
    that equal an earlier line, ``n_repeat_words`` the words inside any run of 8 words that
    the text holds twice or more. ``base_failed``: fewer than 20 words, or more than 30% of
    them repeated so. ``kept``: not ``base_failed``, and a score of at least ``floor``.

    Null texts are empty and score 0, as every text does if nothing is trusted. Repeated
    rows are judged, and counted in the corpus, one by one.
    """
    ratios = log_ratios(docs, trusted, buckets, most)
    found = identified(docs).mapInArrow(
        _judge_rows(ratios, floor),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "score double, likely boolean",
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("likely")).alias("kept"), "score",
    )
