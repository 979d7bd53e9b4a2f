"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either is the look of the line and of its neighbours,
and the state of the line before it. The model is trained on documents with known quality, whose
lines all take the document's label. A document's score is the probability of its lines being
good, by forward-backward marginals, weighted by their lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.llm.batches import annotate
from sifter.llm.tables import stored

# Measures of a line and the limits that sort their values into bins.
MEASURES = {
    "characters": (1, 20, 60, 150, 400, 1000),
    "words": (1, 3, 8, 20, 60, 150),
    "word_length": (2.5, 3.5, 4.5, 5.5, 7, 9),
    "upper": (0.001, 0.02, 0.05, 0.1, 0.3, 0.6),
    "digits": (0.001, 0.01, 0.03, 0.1, 0.3),
    "stops": (0.001, 0.01, 0.02, 0.04, 0.08, 0.15),
    "symbols": (0.0001, 0.005, 0.02, 0.06, 0.15, 0.3),
    "beyond_ascii": (0.001, 0.02, 0.05, 0.1, 0.3),
    "different_words": (0.1, 0.25, 0.4, 0.6, 0.8, 0.95),
    "same_as_before": (0.001, 0.02, 0.05, 0.2, 0.5),
}
BINS = max(map(len, MEASURES.values())) + 1
FEATURES = 3 * len(MEASURES) * BINS + 1

_UPPER = bytes(range(0x41, 0x5B))
_DIGITS = b"0123456789"
_STOPS = b".,;:?!'\"()-"
_SYMBOLS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b not in _STOPS)
_BEYOND = bytes(range(0x80, 0x100))


def line_bins(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """For each line the bin of every measure, and its length in bytes (one at least)."""
    rows = []
    for line in (text or "").encode().split(b"\n"):
        size, words = len(line), line.split()
        n, total = max(len(words), 1), max(size, 1)
        share = lambda kind: (size - len(line.translate(None, kind))) / total
        again = sum(map(bytes.__eq__, words, words[1:])) / n
        rows.append((
            size, len(words), sum(map(len, words)) / n, share(_UPPER), share(_DIGITS), share(_STOPS), share(_SYMBOLS),
            share(_BEYOND), len(set(words)) / n, again,
        ))
    values = np.array(rows, np.float64)
    bins = [np.searchsorted(limits, values[:, i], side="right") for i, limits in enumerate(MEASURES.values())]
    return np.stack(bins, axis=1).astype(np.uint8), np.maximum(values[:, 0], 1).astype(np.uint32)


def feature_ids(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the features that are on for each line: its own bins and those of its neighbours.

    ``bins`` holds the lines of several documents of ``lengths`` lines. The last feature stands
    for a missing neighbour.
    """
    own = bins + BINS * np.arange(len(MEASURES))
    span = len(MEASURES) * BINS
    before = np.r_[own[:1], own[:-1]] + span
    after = np.r_[own[1:], own[-1:]] + 2 * span
    ends = np.cumsum(lengths)
    before[ends - lengths] = 3 * span
    after[ends - 1] = 3 * span
    return np.concatenate([own, before, after], axis=1)


@dataclass
class LineModel:
    """Weights of the features for a good line, and of each pair of consecutive states."""

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each line being good, and the expected number of each move per document."""
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        alive = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left") if len(sizes) else []
        good = self.weights[ids].sum(axis=1)
        emit = np.exp(np.stack([np.minimum(-good, 0), np.minimum(good, 0)], axis=1))
        step = np.exp(self.moves - self.moves.max())
        ahead = np.zeros_like(emit)
        for t, n in enumerate(alive):
            at = starts[:n] + t
            now = emit[at] * (ahead[at - 1] @ step if t else 1.0)
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        back = np.ones_like(emit)
        moved = np.zeros((len(lengths), 2, 2))
        for t in range(len(alive) - 1, 0, -1):
            at = starts[: alive[t]] + t
            later = emit[at] * back[at]
            both = ahead[at - 1][:, :, None] * step * later[:, None, :]
            moved[order[: alive[t]]] += both / both.sum(axis=(1, 2), keepdims=True)
            now = later @ step.T
            back[at - 1] = now / now.sum(axis=1, keepdims=True)
        both = ahead * back
        return both[:, 1] / both.sum(axis=1), moved


def train(
    documents: list[tuple[np.ndarray, int]], rounds: int = 120, rate: float = 0.1, penalty: float = 1e-4, longest: int = 64
) -> LineModel:
    """Fit a model by gradient ascent on the likelihood of the labels.

    ``documents`` pairs the line bins of each with its label; those longer than ``longest`` lines
    are trained on in parts. Both labels weigh the same in all, however rare one is.
    """
    model = LineModel(np.zeros(FEATURES), np.zeros((2, 2)))
    parts = [(b[i : i + longest], y) for b, y in documents for i in range(0, len(b), longest)]
    if not parts:
        return model
    lengths = np.array([len(b) for b, _ in parts])
    labels = np.array([y for _, y in parts])
    ids = feature_ids(np.concatenate([b for b, _ in parts]), lengths)
    share = np.array([max((labels == k).sum(), 1) for k in (0, 1)])
    weight = (0.5 / share)[labels] / lengths
    true_moves = np.zeros((len(parts), 2, 2))
    true_moves[np.arange(len(parts)), labels, labels] = lengths - 1
    line_label, line_weight = np.repeat(labels, lengths), np.repeat(weight, lengths)
    square_w, square_m = np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)
    for _ in range(rounds):
        good, moved = model.marginals(ids, lengths)
        error = (line_label - good) * line_weight
        slope = np.bincount(ids.ravel(), np.repeat(error, ids.shape[1]), FEATURES) - penalty * model.weights
        slope_moves = ((true_moves - moved) * weight[:, None, None]).sum(axis=0) - 10 * penalty * model.moves
        square_w = 0.9 * square_w + 0.1 * slope**2
        square_m = 0.9 * square_m + 0.1 * slope_moves**2
        model.weights += rate * slope / np.sqrt(square_w)
        model.moves += rate * slope_moves / np.sqrt(square_m)
    return model


def _unpacked(rows: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bins, lines per document and line sizes of packed documents."""
    bins = np.frombuffer(b"".join(r[0] for r in rows), np.uint8).reshape(-1, len(MEASURES))
    sizes = np.frombuffer(b"".join(r[1] for r in rows), "<u4")
    return bins, np.array([len(r[1]) // 4 for r in rows], np.int64), sizes


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = 6000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_id_col: str = "doc_id",
    label_col: str = "quality",
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text, one row per input row.

    ``labels`` holds the documents to learn from, with 1 for good and 0 for bad; rows without an
    id or label are left out. The model is fitted to at most ``sample_documents`` of each label,
    chosen by a hash of the id. Nothing but the text enters a score. A NULL text is an empty line;
    without labels every score is one half.
    """

    def measure():
        def step(texts):
            lines = [line_bins(t) for t in texts]
            return None, {"bins": [b.tobytes() for b, _ in lines], "sizes": [s.tobytes() for _, s in lines]}

        return step

    measured = stored(annotate(docs, {"doc_id": id_col}, text_col, "bins binary, sizes binary", measure), "lines")
    known = labels.select(F.col(label_id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    examples = []
    for label in (0, 1):
        sample = measured.join(known.where(F.col("label") == label), "doc_id").orderBy(F.xxhash64("doc_id"), "bins")
        rows = sample.select("bins").limit(sample_documents).collect()
        examples += [(np.frombuffer(r["bins"], np.uint8).reshape(-1, len(MEASURES)), label) for r in rows]
    model = train(examples)

    def score():
        def step(rows):
            bins, lengths, sizes = _unpacked([(r["bins"], r["sizes"]) for r in rows])
            good, _ = model.marginals(feature_ids(bins, lengths), lengths)
            first = np.cumsum(lengths) - lengths
            scores = np.add.reduceat(good * sizes, first) / np.add.reduceat(sizes.astype(np.float64), first)
            return None, {"score": np.clip(scores, 0, 1)}

        return step

    lines = measured.select("doc_id", F.struct("bins", "sizes").alias("lines"))
    return annotate(lines, {"doc_id": "doc_id"}, "lines", "score double", score)
