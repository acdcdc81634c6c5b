import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm.packing import filling_combinations, non_negative_weights, pack_documents, packing_plan
from skyledger.llm.tokens import byte_level_encoder

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("count", [0, 1, 40, 3000])
def test_plan_holds_every_piece_once(count):
    rng = random.Random(count)
    pieces = Counter(min(64, int(rng.expovariate(0.05)) + 1) for _ in range(count))
    histogram = np.array([pieces[i] for i in range(65)])
    used = Counter()
    for lengths, repeats in packing_plan(histogram):
        assert sum(lengths) <= 64 and repeats > 0
        for x in lengths:
            used[x] += repeats
    assert used == pieces


def test_weights_solve_the_histogram():
    """A histogram made of known combinations is used up; the optimum's conditions hold."""
    combinations = filling_combinations(24)
    rng = np.random.default_rng(2)
    target = np.zeros(25)
    for j in rng.choice(len(combinations), 9, replace=False):
        np.add.at(target, combinations[j], rng.integers(1, 50))
    target[0] = 0
    for histogram in (target, rng.integers(0, 90, 25).astype(float)):
        histogram[0] = 0
        weights = non_negative_weights(combinations, histogram)
        rest = histogram.copy()
        for c, w in zip(combinations, weights):
            np.subtract.at(rest, c, w)
        rest[0] = 0
        gain = rest[combinations].sum(axis=1)
        assert weights.min() >= 0 and gain.max() < 1e-4 and np.abs(gain[weights > 0]).max(initial=0) < 1e-4
        if histogram is target:
            assert np.abs(rest).max() < 1e-4


def test_pieces_round_trip(spark):
    """Texts made up for the test: several scripts, long and odd rows."""
    rng = random.Random(8)
    words = ["the", " été", "don't", "12345", "\n\n", "  ", "日本語", "🙂", "x" * 40, "<|endoftext|>", "!?", "\t"]
    texts = [None, "", " ", *(" ".join(rng.choices(words, k=rng.choice([3, 60, 900]))) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, "s", 5) for i, t in enumerate(texts)], "doc_id long, text string, start string, length int")
    got = pack_documents(docs.repartition(4), TOKENIZER, window=256).collect()
    reference = Tokenizer.from_file(TOKENIZER)
    ids = {i: [*reference.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert len(piece) == r.length and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())
        by_document[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for pieces, total in [(by_document[i], len(ids[i])) for i in ids] + [(s, None) for s in by_sequence.values()]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert at == total if total else at <= 256


@pytest.mark.parametrize("space", [" ", "\n"])
def test_long_runs_of_white_space(space):
    """A text made up for the test."""
    text = "before" + space * 1_100_000 + "after<|endoftext|> it"
    expected = Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert byte_level_encoder(TOKENIZER)(text).tolist() == expected


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
