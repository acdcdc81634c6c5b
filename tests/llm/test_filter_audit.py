import random
import re
from itertools import permutations

from skyledger.llm.filter_audit import audit_filters

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(rows):
    """The letters each row fails, by definition."""
    out = []
    for doc_id, text, _, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(other < doc_id and (t or "") == text for other, t, _, _ in rows),
        }
        out.append({letter for letter, failed in fails.items() if failed})
    return out


def plain_audit(rows, labels):
    """Applies every order to every document, one step after another."""
    failed, out = failures(rows), {}
    for part in {lang or "" for _, _, lang, _ in rows}:
        mine = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                lost = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                out[part, order, step] = [
                    len(left), len(lost), sum(letter in f for _, f in mine) - len(lost), sum(f == {letter} for _, f in mine),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in lost), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in lost),
                ]
                total[letter] += len(lost)
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return out


def audit(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, mask string")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = audit_filters(docs, marks).collect()
    found = {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in got}
    assert len(found) == len(got)
    return found


def test_every_order_matches_step_by_step_filtering(spark):
    """Texts are made up to fail every mix of filters; some are copied into other languages."""
    rng = random.Random(4)
    rows = []
    for i in range(90):
        words = [f"w{rng.randrange(9000 if rng.random() < 0.6 else 40)}" for _ in range(rng.choice([5, 199, 200, 260]))]
        if rng.random() < 0.3:
            words = [w.upper() for w in words]
        if rng.random() < 0.3:
            words[0] = rng.choice("#$%&*|")
        rows.append((i, rng.choice([" ", "\n", "\x0b "]).join(words), rng.choice(["en", "fr", None]), None))
    rows += [(200 + i, rng.choice(rows)[1], rng.choice(["en", "de", ""]), None) for i in range(30)]
    rows += [(300, None, "en", None), (301, "", "en", None), (302, " \x1fé", "xx", None), (303, None, None, None)]
    rng.shuffle(rows)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 310, 3)}
    expected = plain_audit(rows, labels)
    assert audit(spark, rows, labels) == expected
    assert len({frozenset(f) for f in failures(rows)}) > 12


def test_rows_that_repeat_a_doc_id_count_each(spark):
    """No row is a copy of one with its own doc_id, whatever its language."""
    rows = [(1, "same", "en", None), (1, "same", "en", None), (1, "same", "fr", None), (2, "same", "en", None)]
    assert audit(spark, rows, {1: (1, 0), 5: (1, 1)}) == plain_audit(rows, {1: (1, 0)})


def test_no_documents(spark):
    assert audit(spark, [], {}) == {}


def test_rows_without_an_identifier_go(spark):
    assert audit(spark, [(None, "text", "en", None)], {}) == {}
