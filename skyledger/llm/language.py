"""Language identification by a small bidirectional recurrent network over bytes.

Two gated recurrent layers read a stretch of text from either side. At every byte their
states give a probability for each language, and a document's probability is the mean
over all its bytes. The network is trained here with numpy, by backpropagation through
time; a document is read in stretches side by side, so that each step is one matrix
product over many of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from skyledger.llm.texts import Rows, byte_rows, identified

_STRETCH = 48
_LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place: shaped like the hyperbolic tangent, at a fraction of its
    cost. Its slope is (1 - |result|) squared."""
    x /= np.abs(x) + 1
    return x


def _read(layer: dict, steps: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States after every step, one column per stretch; ``steps`` holds one row of bytes
    per step. With ``keep``, also what training needs."""
    size = layer["u"].shape[1]
    states = np.zeros((len(steps) + 1, size, steps.shape[1]), np.float32)
    kept = []
    for t, codes in enumerate(steps):
        before = states[t]
        given, own = layer["x"].take(codes, axis=1), layer["u"] @ before
        gates = given[: 2 * size]
        gates += own[: 2 * size]
        _squash(gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:size], gates[size:]
        new = given[2 * size :]
        new += reset * own[2 * size :]
        _squash(new)
        after = np.subtract(before, new, out=states[t + 1])
        after *= update
        after += new
        if keep:
            kept.append((update, reset, new, own[2 * size :]))
    return states, kept


def _learn(layer: dict, steps: np.ndarray, states: np.ndarray, kept: list, from_above: np.ndarray) -> dict:
    """Gradients of one layer, by backpropagation through time."""
    to_given, to_u = np.empty((len(layer["x"]), *steps.shape), np.float32), np.zeros_like(layer["u"])
    carried = np.zeros_like(states[0])
    for t in range(len(steps) - 1, -1, -1):
        update, reset, new, own = kept[t]
        d = carried + from_above[t]
        d_new = d * (1 - update) * (1 - np.abs(new)) ** 2
        d_update = d * (states[t] - new) * (1 - np.abs(2 * update - 1)) ** 2 / 2
        d_reset = d_new * own * (1 - np.abs(2 * reset - 1)) ** 2 / 2
        to_given[:, t] = np.concatenate([d_update, d_reset, d_new])
        d_own = np.concatenate([d_update, d_reset, d_new * reset])
        to_u += d_own @ states[t].T
        carried = d * update + layer["u"].T @ d_own
    codes = steps.ravel()
    to_x = np.stack([np.bincount(codes, row.ravel(), 256) for row in to_given]).astype(np.float32)
    return {"x": to_x, "u": to_u}


def _probabilities(model: dict, steps: np.ndarray, keep: bool = False):
    """Probability of each language (second axis) at every byte, and what led to it."""
    ahead, kept_ahead = _read(model["ahead"], steps, keep)
    back, kept_back = _read(model["back"], steps[::-1], keep)
    both = np.concatenate([ahead[1:], back[:0:-1]], axis=1)
    scores = model["out"]["w"] @ both + model["out"]["b"]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores, both, (ahead, kept_ahead, back, kept_back)


def train_languages(samples: list[tuple[bytes, str]], size: int = 8, rounds: int = 500, batch: int = 128, seed: int = 0) -> dict | None:
    """A network from ``(text, language)``; every language counts alike. None without
    samples."""
    names = sorted({name for text, name in samples if text})
    if not names:
        return None
    rng = np.random.default_rng(seed)
    layer = lambda: {
        "x": rng.normal(0, 0.3, (3 * size, 256)).astype(np.float32),
        "u": rng.normal(0, size**-0.5, (3 * size, size)).astype(np.float32),
    }
    model = {
        "ahead": layer(), "back": layer(),
        "out": {"w": rng.normal(0, 0.3, (len(names), 2 * size)).astype(np.float32), "b": np.zeros((len(names), 1), np.float32)},
    }
    moments = {(part, k): [np.zeros_like(v), np.zeros_like(v)] for part, own in model.items() for k, v in own.items()}
    by_name = [[text for text, own in samples if own == name and text] for name in names]
    for step in range(1, rounds + 1):
        truth = rng.integers(0, len(names), batch)
        steps = np.full((_STRETCH, batch), 32, np.uint8)
        for column, label in enumerate(truth):
            text = by_name[label][rng.integers(len(by_name[label]))]
            start = rng.integers(max(len(text) - _STRETCH, 0) + 1)
            part = np.frombuffer(text[start : start + _STRETCH], np.uint8)
            steps[: len(part), column] = part
        found, both, (ahead, kept_ahead, back, kept_back) = _probabilities(model, steps, keep=True)
        found[:, truth, np.arange(batch)] -= 1
        found /= batch * _STRETCH / 8
        above = model["out"]["w"].T @ found
        grads = {
            "ahead": _learn(model["ahead"], steps, ahead, kept_ahead, above[:, :size]),
            "back": _learn(model["back"], steps[::-1], back, kept_back, above[::-1, size:]),
            "out": {"w": np.tensordot(found, both, axes=([0, 2], [0, 2])), "b": found.sum(axis=(0, 2))[:, None]},
        }
        rate = 0.02 * min(1.0, 2 * (1 - step / (rounds + 1)))
        for (part, k), (mean, square) in moments.items():  # Adam
            g = np.clip(grads[part][k], -1, 1)
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            model[part][k] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return model | {"names": names}


def language_probabilities(texts: list[bytes], model: dict, together: int = 2048) -> np.ndarray:
    """Mean probability of each language over all bytes of each text (none may be empty)."""
    counts = np.array([-(-len(text) // _STRETCH) for text in texts])
    owner = np.repeat(np.arange(len(texts)), counts)
    joined = b"".join(text.ljust(n * _STRETCH) for text, n in zip(texts, counts.tolist()))
    stretches = np.frombuffer(joined, np.uint8).reshape(-1, _STRETCH)
    left = np.full(len(stretches), _STRETCH)
    left[np.cumsum(counts) - 1] = [len(text) - (n - 1) * _STRETCH for text, n in zip(texts, counts.tolist())]
    sums = np.zeros((len(texts), len(model["names"])))
    for start in range(0, len(stretches), together):
        steps = np.ascontiguousarray(stretches[start : start + together].T)
        found, _, _ = _probabilities(model, steps)
        found *= (np.arange(_STRETCH)[:, None] < left[start : start + together])[:, None, :]
        np.add.at(sums, owner[start : start + together], found.sum(axis=0).T)
    return sums / np.array([len(text) for text in texts])[:, None]


def identify_languages(docs: DataFrame, model: dict | None) -> DataFrame:
    """One row per document: ``doc_id``, ``language`` and ``score``, its probability.

    A text that is null or has no letter is ``und`` with score 0, as is every text without
    a model. Of equally probable languages the first by name is taken.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("language", pa.string()), ("score", pa.float64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, waiting, size = Rows(schema), [], 0

        def settle() -> None:
            found = language_probabilities([text for _, text in waiting], model)
            for (doc_id, _), row in zip(waiting, found):
                best = int(row.argmax())
                out.add(doc_id, model["names"][best], min(float(row[best]), 1.0))

        for doc_id, text in byte_rows(batches, "doc_id", "text"):
            if model and _LETTER.search(text.decode()):
                waiting.append((doc_id, text))
                size += len(text)
            else:
                out.add(doc_id, UNDETERMINED, 0.0)
            if size >= 1_000_000:
                settle()
                waiting, size = [], 0
            if out.full():
                yield out.take()
        if waiting:
            settle()
        yield out.take()

    return identified(docs).mapInArrow(rows, "doc_id long, language string, score double")
