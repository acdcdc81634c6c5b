import random

import pytest

from skyledger.llm.repeated_bytes import _shared_anchors, remove_repeated_strings
from skyledger.llm.repeated_words import remove_repeated_passages

SCHEMA = "doc_id long, text string, leader string, spans int, copies string"


def made_up_texts(seed, count=60):
    """Texts made up for the test: random words with shared passages, exact and near
    copies, periodic runs, non-ASCII letters, and empty, blank and null rows."""
    rng = random.Random(seed)
    vocabulary = ["ab", "ß", "naïve", "x", "the", "of", "long-word", "q1", "été", "."]
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 40))) for _ in range(6)]
    texts = [None, "", " \t\n", "one", "a " * 90, "a " * 90, "ab ab\n" * 50, "é" * 150]
    while len(texts) < count:
        parts = []
        for _ in range(rng.randint(1, 6)):
            parts.append(rng.choice(passages) if rng.random() < 0.4 else " ".join(rng.choices(vocabulary, k=rng.randint(1, 30))))
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
        if rng.random() < 0.2:
            texts.append(rng.choice(texts))
    rng.shuffle(texts)
    return list(enumerate(texts))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 1, None) for i, t in rows], SCHEMA).repartition(5)


def passages_by_brute_force(rows, window):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = [w for w in (text or "").encode().split()]
        gone = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone.update(range(i, i + window))
            seen.add(run)
        out[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def strings_by_brute_force(rows, length):
    count, out = {}, {}
    for _, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            count[data[i : i + length]] = count.get(data[i : i + length], 0) + 1
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if count[data[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("seed, window", [(1, 20), (2, 9), (3, 8)])
def test_passages_match_brute_force(spark, seed, window):
    rows = made_up_texts(seed)
    got = remove_repeated_passages(frame(spark, rows), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == passages_by_brute_force(rows, window)
    assert len(got) == len(rows)


@pytest.mark.parametrize("seed, length", [(1, 200), (4, 60), (5, 33)])
def test_strings_match_brute_force(spark, seed, length):
    rows = made_up_texts(seed)
    got = remove_repeated_strings(frame(spark, rows), length).collect()
    expected = strings_by_brute_force(rows, length)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected
    assert len(got) == len(rows)


@pytest.mark.parametrize("most", [1, 12])
def test_strings_around_crowded_anchors(spark, most):
    """Texts made up for the test: one line in ever different surroundings, at times with
    the same words before or after it."""
    rng = random.Random(most)
    line, near = "This very common line stands in most of the texts. ", ["same words here " * 3, "other words there " * 3]
    around = lambda: rng.choice([*near, " ".join(str(rng.randrange(10**6)) for _ in range(12))])
    rows = made_up_texts(9) + [(100 + i, around() + line + around() + (line + around() if i % 4 == 0 else "")) for i in range(60)]
    got = remove_repeated_strings(frame(spark, rows), 80, most).collect()
    expected = strings_by_brute_force(rows, 80)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected


def test_crowded_anchors_do_not_meet_in_a_task(spark):
    anchors = spark.createDataFrame([(7, i, 1) for i in range(5)] + [(8, 0, 2), (9, 1, 1)], "anchor long, doc_id long, blocks long")
    got = {r.doc_id: (r.shared, r.crowded) for r in _shared_anchors(anchors, 4).collect()}
    assert got == {0: ([8], [7]), **{i: ([], [7]) for i in range(1, 5)}}


def test_texts_longer_than_one_part(spark):
    """A passage is found on both sides of the border between two parts of a long text."""
    rng = random.Random(6)
    words = [str(rng.randrange(10**6)) for _ in range(300_000)]
    passage = [str(rng.randrange(10**6)) for _ in range(60)]
    border = 1 << 18
    long_text = " ".join(words[: border - 30] + passage + words[border - 30 :])
    rows = [(1, " ".join(passage)), (2, long_text), (None, long_text)]
    got = {r.doc_id: r.n_removed for r in remove_repeated_passages(frame(spark, rows)).collect()}
    assert got == {1: 0, 2: 60}
    cut = {r.doc_id: r.n_removed for r in remove_repeated_strings(frame(spark, rows)).collect()}
    assert cut[1] == len(" ".join(passage)) <= cut[2] <= cut[1] + 4  # neighbouring bytes may agree too


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_strings])
def test_no_rows(spark, operator):
    assert operator(frame(spark, [])).count() == 0
