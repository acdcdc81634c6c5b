"""Toxic text told by compression distance.

Two zstandard dictionaries are trained, one on windows of toxic text that hold fragments
ordinary text lacks, one on ordinary text. Every word of a document is a window: the
bytes it takes with the ordinary dictionary less those with the toxic one say which kind
of text it is closer to. Documents are judged by how many of their windows gain how much;
weights and threshold are calibrated on documents the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from skyledger.llm.texts import Rows, byte_rows, identified

_FRAGMENT = 5
_GAINS = 8
_LEVEL = 12
#: What ends every window and both dictionaries. zstandard stores a block as it is unless
#: compression saves some bytes; a common end always saves them, so that small gains count.
_END = bytes(range(32))
_CACHED = 300_000


def _fragments(window: bytes) -> set[bytes]:
    return {window[i : i + _FRAGMENT] for i in range(len(window) - _FRAGMENT + 1)}


def _windows(text: bytes) -> list[bytes]:
    return text.lower().split()


def _dictionary(windows: Counter, size: int) -> bytes:
    """The most frequent windows, the most frequent last, where they are cheapest to reach."""
    chosen, used = [], 0
    for window, _ in sorted(windows.items(), key=lambda w: (-w[1], w[0])):
        used += len(window) + 1
        if used > size:
            break
        chosen.append(b" " + window)
    return b"".join(reversed(chosen)) + _END


class _Gains:
    """Bytes saved per window by the toxic dictionary, as counts of 1 to 8 or more."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        def compressor(content: bytes):
            parameters = zstandard.ZstdCompressionParameters.from_level(_LEVEL, source_size=64, dict_size=len(content))
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            return zstandard.ZstdCompressor(dict_data=data, compression_params=parameters)

        self.toxic, self.ordinary, self.known = compressor(toxic), compressor(ordinary), {}

    def of(self, text: bytes) -> np.ndarray:
        """log(1 + count) for every gain, then for all windows."""
        known, windows = self.known, _windows(text)
        counts = np.zeros(_GAINS + 1)
        for window in windows:
            gain = known.get(window)
            if gain is None:
                whole = b" " + window + _END
                gain = len(self.ordinary.compress(whole)) - len(self.toxic.compress(whole))
                if len(known) >= _CACHED:
                    known.clear()
                known[window] = gain
            if gain > 0:
                counts[min(gain, _GAINS) - 1] += 1
        counts[_GAINS] = len(windows)
        return np.log1p(counts)


def _regression(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression with an intercept (last), by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w


def train_toxicity(
    samples: list[tuple[bytes, int]], threshold: float = 0.7, stands_for: dict[int, float] | None = None
) -> dict | None:
    """A model from ``(text, 0 or 1)``: dictionaries from every second text of a label,
    weights from the others. The score that separates the labels best becomes
    ``threshold``; there a text counts as the number of texts that one of its label
    ``stands_for`` (1 if not given), so that the corpus's own mix decides. None if a label
    has fewer than four texts."""
    texts = {label: [text for text, own in samples if own == label] for label in (0, 1)}
    if min(map(len, texts.values())) < 4:
        return None
    seen, unseen = ({label: t[half::2] for label, t in texts.items()} for half in (0, 1))
    windows = {label: Counter(w for text in t for w in _windows(text)) for label, t in seen.items()}
    held = {
        label: Counter(f for text in t for f in set().union(*(_fragments(b" " + w) for w in set(_windows(text)))))
        for label, t in seen.items()
    }
    share = {f: (held[0][f] + 0.5) / len(seen[0]) for f in held[1]}
    typical = {
        f for f, n in held[1].items()
        if n / len(seen[1]) >= 20 * share[f] and n * np.log(n / len(seen[1]) / share[f]) >= 15
    }
    toxic = Counter({w: n for w, n in windows[1].items() if not typical.isdisjoint(_fragments(b" " + w))})
    model = {"toxic": _dictionary(toxic, 16_000), "ordinary": _dictionary(windows[0], 110_000)}
    gains = _Gains(model["toxic"], model["ordinary"])
    x = np.array([gains.of(text) for label in (0, 1) for text in unseen[label]])
    y = np.repeat([0, 1], [len(unseen[0]), len(unseen[1])])
    weights = _regression(x, y)
    scores = np.hstack([x, np.ones((len(x), 1))]) @ weights
    order = np.argsort(-scores, kind="stable")
    counts = np.array([(stands_for or {}).get(label, 1.0) for label in (0, 1)])[y]
    f1 = 2 * np.cumsum((counts * y)[order]) / (np.cumsum(counts[order]) + (counts * y).sum())
    f1[:-1][scores[order][:-1] == scores[order][1:]] = 0  # equal scores fall on one side
    best = int(f1.argmax())
    border = (scores[order[best]] + scores[order[min(best + 1, len(order) - 1)]]) / 2
    weights[-1] += np.log(threshold / (1 - threshold)) - border
    return model | {"weights": weights}


def score_toxicity(docs: DataFrame, model: dict | None) -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, from 0 to 1, higher for toxic text.
    Null and empty texts are scored as texts without windows; without a model every score
    is 0."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains, out = model and _Gains(model["toxic"], model["ordinary"]), Rows(schema)
        for doc_id, text in byte_rows(batches, "doc_id", "text"):
            out.add(doc_id, 1 / (1 + np.exp(-(gains.of(text) @ model["weights"][:-1] + model["weights"][-1]))) if model else 0.0)
            if out.full():
                yield out.take()
        yield out.take()

    return identified(docs).mapInArrow(rows, "doc_id long, score double")
