import os
import zlib

import numpy as np
import pytest

from skyledger.llm import jobs
from skyledger.llm.language import _learn, _read, identify_languages, train_languages
from skyledger.llm.quality import score_quality, train_quality, vote
from skyledger.llm.samples import labelled_sample, sample_weights
from skyledger.llm.toxicity import score_toxicity, train_toxicity

ODD = [(1, None, 1), (2, "", 1), (3, "x", 1), (4, "\U0001f642 123", 1), (None, "no id", 1), (5, "été " * 9000, 1), (5, "été " * 9000, 1)]


@pytest.fixture(scope="module")
def tables(tables_root):
    return os.path.join(tables_root, "sf0.01")


def held_out(rows, folds, part):
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == part) for r in rows)
    return {r.doc_id: r for r in rows if r.held_out}


@pytest.mark.parametrize("job, label, folds, part, least", [
    (jobs.document_quality, "quality", 4, 2, 0.95), (jobs.document_toxicity, "toxic", 3, 1, 0.9),
])
def test_scores_on_withheld_labels(spark, tables, job, label, folds, part, least):
    rows = job(spark, tables).collect()
    assert len(rows) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    scored = held_out(rows, folds, part)
    labels = [r for r in spark.read.parquet(f"{tables}/labels.parquet").collect() if r.doc_id in scored]
    assert np.mean([scored[r.doc_id].predicted == r[label] for r in labels]) >= least


def test_a_capped_sample_keeps_the_mix_of_labels(spark):
    """Labels and texts made up for the test: nine of ten equal texts are good."""
    docs = spark.createDataFrame([(i, "same words", int(i % 10 > 0)) for i in range(200)], "doc_id long, text string, good int")
    sample, weights = labelled_sample(docs, docs, "good", 7), sample_weights(docs, "good", 7)
    assert len(sample) == 14 and weights == {0: 20 / 7, 1: 180 / 7}
    assert vote([b"same words"], train_quality(sample, stands_for=weights), 14)[0] == pytest.approx(0.9)


def test_toxic_border_follows_the_mix_of_labels():
    """Texts made up for the test: some ordinary ones hold a few of the toxic words."""
    rng = np.random.default_rng(3)
    bad, calm = [f"zzq{i}xx" for i in range(20)], [f"calm{i}" for i in range(200)]
    samples = [
        (" ".join([*rng.choice(bad, min(rng.poisson(4 if label else 0.7), 20)), *rng.choice(calm, 20)]).encode(), label)
        for label in (0, 1) for _ in range(400)
    ]
    even, rare = train_toxicity(samples), train_toxicity(samples, stands_for={0: 20.0, 1: 1.0})
    assert (even["weights"][:-1] == rare["weights"][:-1]).all() and rare["weights"][-1] < even["weights"][-1]


def test_languages_of_withheld_documents(spark, tables):
    scored = held_out(jobs.document_languages(spark, tables).collect(), 5, 0)
    docs = [r for r in spark.read.parquet(f"{tables}/documents.parquet").collect() if r.doc_id in scored and r.text.strip()]
    assert np.mean([scored[r.doc_id].lang_pred == r.lang for r in docs]) >= 0.97


def test_network_gradients():
    """Backpropagation agrees with finite differences."""
    rng = np.random.default_rng(0)
    layer = {"x": rng.normal(size=(9, 256)), "u": rng.normal(size=(9, 3))}
    steps, weights = rng.integers(0, 4, (5, 6)).astype(np.uint8), rng.normal(size=(5, 3, 6))
    states, kept = _read(layer, steps, keep=True)
    grads = _learn(layer, steps, states, kept, weights)
    for name, at in (("u", (0, 1)), ("u", (4, 2)), ("u", (8, 0)), ("x", (1, 2)), ("x", (5, 1)), ("x", (7, 3))):
        value, total = layer[name][at], []
        for step in (1e-3, -1e-3):
            layer[name][at] = value + step
            total.append((_read(layer, steps)[0][1:].astype(float) * weights).sum())
        layer[name][at] = value
        assert grads[name][at] == pytest.approx((total[0] - total[1]) / 2e-3, rel=0.05, abs=0.02)


def test_odd_rows_and_missing_models(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, score int")
    samples = [(b"good calm text here", 1), (b"BAD!! $$$ ***", 0)] * 6
    for scores in (score_quality(docs, train_quality(samples)), score_quality(docs, None),
                   score_toxicity(docs, train_toxicity(samples)), score_toxicity(docs, train_toxicity([]))):
        rows = scores.collect()
        assert sorted(r.doc_id for r in rows) == [1, 2, 3, 4, 5, 5] and all(0 <= r.score <= 1 for r in rows)
    model = train_languages([(b"the of and with", "en"), ("été où ça".encode(), "fr"), (b"", "xx")], rounds=60)
    found = {r.doc_id: r.language for r in identify_languages(docs, model).collect()}
    assert found == {1: "und", 2: "und", 3: found[3], 4: "und", 5: "fr"} and found[3] in ("en", "fr")
    assert {r.language for r in identify_languages(docs, train_languages([])).collect()} == {"und"}
    assert identify_languages(docs.limit(0), model).count() == score_quality(docs.limit(0), None).count() == 0
