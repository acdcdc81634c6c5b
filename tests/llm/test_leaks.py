import random

from skyledger.llm.leaks import find_leaks


def test_copied_items_are_found_and_others_left(spark):
    """Benchmark items and documents made up for the test."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [rng.choices(vocabulary, k=rng.randint(15, 50)) for _ in range(30)]
    docs, expected = [], set()
    for i in range(90):
        words = rng.choices(vocabulary, k=rng.randint(0, 300))
        if i % 3:
            item = rng.randrange(30)
            copy = list(items[item])
            if i % 3 == 2:
                for at in range(4, len(copy), 9):
                    copy[at] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() + "," for w in copy]
            expected.add((i, item))
        docs.append((i, " ".join(words), None))
    docs += [(200, None, None), (201, "", None), (None, " ".join(items[0]), None)]
    benchmark = [(i, " ".join(words)) for i, words in enumerate(items)] + [(90, None), (None, "a b"), (91, "w1 w2"), (92, "")]
    documents = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    got = find_leaks(documents, table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)
    assert all(r.equal >= 0.8 * r.length and r.length >= 13 for r in got)
    exact = next(r for r in got if r.doc_id % 3 == 1)
    words = [w.lower().strip(",") for w in docs[exact.doc_id][1].split()]
    assert words[exact.start : exact.start + exact.length][: len(items[exact.item_id])] == items[exact.item_id]


def longest_overlap(item, words, least):
    """The longest run of at least ``least`` positions, equal at both ends and in four of
    five places, over every way to lay the item over the words."""
    best = 0
    for offset in range(-len(item), len(words)):
        same = [0 <= offset + i < len(words) and word == words[offset + i] for i, word in enumerate(item)]
        for a in range(len(item)):
            for b in range(a + max(least, best + 1), len(item) + 1):
                if same[a] and same[b - 1] and 5 * sum(same[a:b]) >= 4 * (b - a):
                    best = b - a
    return best


def test_changed_copies_match_brute_force(spark):
    """Copies made up for the test, of 7 to 30 words, with up to a third of the words changed."""
    rng = random.Random(8)
    items = [[f"w{rng.randrange(5000)}" for _ in range(7 + i % 24)] for i in range(240)]
    docs = []
    for item in items:
        copy = item[rng.choice([0, 0, 0, 3]) :]
        for at in rng.sample(range(len(copy)), rng.randint(0, 1 + len(copy) // 4)):
            copy[at] = "changed"
        docs.append([f"v{rng.randrange(5000)}" for _ in range(rng.randrange(5))] + copy)
    expected = {}
    for i, (item, words) in enumerate(zip(items, docs)):
        length = longest_overlap(item, words, min(13, len(item)))
        if length:
            expected[i, i] = length
    documents = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.length for r in find_leaks(documents, table).collect()}
    assert got == expected and 80 < len(got) < 230


def test_typography_and_repeated_rows(spark):
    """Sentences made up for the test: one with curly quotes and dashes, copied with plain ones."""
    item = "“Wer hat die Brücke gebaut?” — fragte sie, ‘und warum’… steht sie über keinem Fluss, Élodie"
    copy = "Wer hat die BRÜCKE gebaut - fragte sie 'und warum' steht sie über keinem Fluss élodie"
    docs = spark.createDataFrame([(1, copy), (1, copy), (1, "else"), (2, "Wer hat die Brücke")], "doc_id long, text string")
    table = spark.createDataFrame([(5, item), (5, item), (5, "some other words that stand in no text")], "item_id long, text string")
    assert [tuple(r) for r in find_leaks(docs, table).collect()] == [(1, 5, 0, 15, 15)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b c d e f g h i")], "item_id long, text string")
    assert find_leaks(docs, some).count() == find_leaks(some.withColumnRenamed("item_id", "doc_id"), items).count() == 0
