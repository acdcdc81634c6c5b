"""Text quality by the votes of the nearest labelled documents.

A document's terms are the three-character shapes it holds: letters are one shape per
case, digits another, everything else stands for itself. Term frequencies are weighted by
rarity and projected on the main directions of the labelled documents (latent semantic
analysis). The labelled vectors go to every task; there each document's cosine with all
of them is taken in blocks, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.texts import byte_rows, identified

_TERMS = 4096
_SHAPES = np.arange(256)
_SHAPES[[*range(97, 123), *range(128, 256)]] = 97
_SHAPES[65:91] = 65
_SHAPES[48:58] = 48


def _terms(texts: list[bytes]) -> np.ndarray:
    """log(1 + count) of each document's shapes of three characters."""
    out = np.zeros((len(texts), _TERMS), np.float32)
    for row, text in zip(out, texts):
        shapes = _SHAPES[np.frombuffer(text, np.uint8)]
        codes = ((shapes[:-2] * 31 + shapes[1:-1]) * 37 + shapes[2:]) % _TERMS
        row += np.bincount(codes, minlength=_TERMS)
    return np.log1p(out, out=out)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def train_quality(
    samples: list[tuple[bytes, int]], size: int = 48, seed: int = 0, stands_for: dict[int, float] | None = None
) -> dict | None:
    """Latent vectors of labelled texts, and the projection that makes them; None without
    samples. ``stands_for`` says how many documents a text of each label represents (1 if
    not given)."""
    if not samples:
        return None
    terms = _terms([text for text, _ in samples])
    rarity = np.log((len(terms) + 1) / ((terms > 0).sum(axis=0) + 1)).astype(np.float32) + 0.1
    weighted = _unit(terms * rarity)
    # The leading right singular vectors, by subspace iteration from a random start.
    basis = np.random.default_rng(seed).normal(size=(_TERMS, size)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    return {
        "projection": rarity[:, None] * basis,
        "vectors": _unit(weighted @ basis),
        "labels": np.array([label for _, label in samples], np.float32),
        "counts": np.array([(stands_for or {}).get(label, 1.0) for _, label in samples], np.float32),
    }


def vote(texts: list[bytes], model: dict, neighbours: int = 15) -> np.ndarray:
    """Share of label 1 among each text's nearest labelled ones, weighted by similarity and
    by the documents they stand for."""
    similar = _unit(_terms(texts) @ model["projection"]) @ model["vectors"].T
    k = min(neighbours, similar.shape[1])
    nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    weights = (np.maximum(np.take_along_axis(similar, nearest, axis=1), 0) + 1e-6) * model["counts"][nearest]
    return (weights * model["labels"][nearest]).sum(axis=1) / weights.sum(axis=1)


def score_quality(docs: DataFrame, model: dict | None, neighbours: int = 15, block: int = 256) -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, from 0 to 1, higher for good text.

    Null, empty and very short texts have no terms; all labelled vectors are then equally
    far, and any of them vote. Without a model every score is 0.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                ids, texts = zip(*byte_rows([batch.slice(start, block)], "doc_id", "text"))
                scores = vote(list(texts), model, neighbours) if model else np.zeros(len(ids))
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "score": scores.astype(float)})

    return identified(docs).mapInArrow(rows, "doc_id long, score double")
