import random
import re

from skyledger.llm.licences import TEMPLATES, find_licences


def bigrams(text):
    words = re.sub(r"(?:[^\w.]|_|\.(?!\d))+", " ", text.lower()).strip().split(" ")
    return list(zip(words, words[1:]))


def runs(pairs, template):
    """``(dice, first, last)`` of all runs that reach 0.8, of at most 1.5 times the template's
    size, from one of its bigrams to another and with its version, if it has one."""
    numbers = {w.removesuffix(".0") for pair in template for w in pair if re.fullmatch(r"[\d.]+", w)}
    template, out = set(template), []
    for first, pair in enumerate(pairs):
        run, words = set(), set()
        for last in range(first, min(len(pairs), first + len(template) * 3 // 2) if pair in template else 0):
            run.add(pairs[last])
            words.update(w.removesuffix(".0") for w in pairs[last])
            dice = 2 * len(run & template) / (len(run) + len(template))
            if dice >= 0.8 and pairs[last] in template and (not numbers or numbers & words):
                out.append((dice, first, last))
    return out


def expected_notices(text):
    found = {}
    for paragraph in re.split(r"\n[ \t\r]*\n\s*", text or ""):
        pairs = bigrams(paragraph)
        matches = [(name, *run) for name, known in TEMPLATES.items() for t in known for run in runs(pairs, bigrams(t))]
        left = {}
        for name, dice, first, last in matches:
            if not any(n != name and d > dice and a <= last and b >= first for n, d, a, b in matches):
                left[name] = max(left.get(name, 0), round(dice, 9))
        for name, dice in left.items():
            best, count = found.get(name, (0, 0))
            found[name] = max(best, dice), count + 1
    if "ISC" in found:  # its text holds that of the other
        found.pop("0BSD", None)
    return found


def test_notices_match_brute_force(spark):
    """Documents made up for the test from templates with changed, lost and added words."""
    rng = random.Random(5)
    templates = [t for name, texts in TEMPLATES.items() if name != "BSD-2-Clause" for t in texts]
    texts = [None, "", "\n\n", "MIT", "licensed " * 3000]
    for _ in range(150):
        notices = []
        for _ in range(rng.randint(1, 3)):
            words = rng.choice(templates).split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(["new", "", "the"])
            if rng.random() < 0.4:
                words = ["As", "noted", "below,", *words, *rng.choices(["and", "the", "software", "stays"], k=9)]
            notices.append(rng.choice([" ", "  ", "\n"]).join(words))
        texts.append(rng.choice(["\n", "\n \n"]).join(notices))
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "doc_id long, text string, dice double")
    expected = {(i, name): found for i, text in enumerate(texts) for name, found in expected_notices(text).items()}
    got = {(r.doc_id, r.licence): (round(r.dice, 9), r.passages) for r in find_licences(docs).collect()}
    assert got == expected and len(got) > 100


def test_each_notice_gives_its_own_licence_alone(spark):
    notices = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    docs = spark.createDataFrame([(i, f"Read this. {text} Thanks.") for i, (_, text) in enumerate(notices)], "doc_id long, text string")
    found = sorted((r.doc_id, r.licence) for r in find_licences(docs).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(notices)]


def test_notices_inside_prose(spark):
    """Texts made up for the test: notices within a line or wrapped, whole texts that share
    clauses, other versions of known licences, and words about licences."""
    shared, clause = TEMPLATES["BSD-2-Clause"][1], TEMPLATES["BSD-3-Clause"][1]
    texts = {
        "The tool is free to use. Licensed under the Apache License, Version 2.0. Write to us with any question.": {"Apache-2.0"},
        "Some words first. This work is licensed under a\nCreative Commons Attribution 4.0\nInternational License. More follows\nhere.": {"CC-BY-4.0"},
        "The licence of this software is not known, and no version of it was ever released under the sun.": set(),
        "Licensed under the Apache License, Version 1.1.": set(),
        "Licensed under CC BY 3.0.": set(),
        "Licensed under CC BY 4.0.\nPhotographs: Licensed under CC BY-SA 4.0.": {"CC-BY-4.0", "CC-BY-SA-4.0"},
        f"{shared}\n\n1. Keep this notice.": {"BSD-2-Clause"},
        f"{shared}\n\n1. Keep this notice.\n\n3. {clause}": {"BSD-3-Clause"},
        f"{shared}\n\n3. {clause}\n\nReleased under the BSD 2-Clause License.": {"BSD-2-Clause", "BSD-3-Clause"},
    }
    found = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(i, name) for i, names in enumerate(texts.values()) for name in names}


def test_no_documents(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
