"""Text quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. What speaks for either are surface features of the
line itself and of the lines before and after it (capitals, symbols, digits, repeated words,
lengths), and how often good follows good and bad follows bad. The forward-backward
algorithm gives each line's probability of being good; their mean, weighted by line length,
is the text's quality. Only the text counts: no language, source or id enters a score.

Training takes labelled texts and gives each line its text's label. The model is a few
dozen weights, so it is fitted on the driver from a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackpulse.llm.corpus import id_and_text, slices, text_key

#: Features of one line; with both neighbours a line has three times as many, and a bias.
N_FEATURES = 11
#: Longer texts are cut into runs of so many lines for training.
TRAINING_RUN = 64

# Byte classes: lower-case, capital, digit, white space, symbol, exclamation, other
# punctuation, first byte of a non-ASCII letter; the rest isn't counted.
_CLASSES = np.full(256, 8, dtype=np.uint8)
for _number, _members in enumerate(
    [range(97, 123), range(65, 91), range(48, 58), b" \t\n\x0b\x0c\r", b"#*$%&|<>", b"!", b".,;:?'\"()-/_=+@~^`[]{}\\", range(0xC2, 0xF5)]
):
    _CLASSES[list(_members)] = _number


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines (rows), the texts' numbers of lines, and the lines' sizes in bytes."""
    counts = np.array([text.count("\n") + 1 for text in texts])
    lines = [line for text in texts for line in text.encode("utf-8", "surrogatepass").split(b"\n")]
    sizes = np.array([len(line) for line in lines])
    kinds = _CLASSES[np.frombuffer(b"\n".join(lines) + b"\n", dtype=np.uint8)]
    starts = np.r_[0, np.cumsum(sizes + 1)[:-1]]
    by_kind = [np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(8)]
    lower, capital, digit, _, symbol, exclaim, punctuation, foreign = by_kind
    split = [line.split() for line in lines]
    words = np.array([len(s) for s in split])
    distinct = np.array([len(set(s)) for s in split])
    some, length = np.maximum(words, 1), np.maximum(sizes, 1)
    letters = np.maximum(lower + capital + foreign, 1)
    features = [
        capital / letters,
        np.minimum(symbol / some, 4),
        np.minimum(exclaim / some, 4),
        digit / length,
        np.minimum(punctuation / some, 4),
        distinct / some,
        np.log1p(distinct) / np.log1p(some),
        np.log1p(words) / 5,
        np.minimum(sizes / some, 40) / 10,
        (lower + capital + foreign) / length,
        words < 3,
    ]
    return np.stack(features, axis=1).astype(np.float32), counts, sizes


def with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Put the features of the lines before and after beside each line's own, and a bias.
    A text's first and last line have zeros there."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    ends = np.cumsum(counts)
    before[(ends - counts)[counts > 0]] = 0
    after[ends[counts > 0] - 1] = 0
    return np.concatenate([features, before, after, np.ones((len(features), 1), np.float32)], axis=1)


@dataclass
class LineModel:
    """Weights for a line being good rather than bad, and log potentials of neighbours:
    ``moves[a, b]`` for a line in state *a* followed by one in state *b* (1 is good)."""

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Forward-backward over all texts at once.

        Returns every line's probability of being good, the expected number of moves
        between states, and the sum of the texts' log normalisers.
        """
        order = np.argsort(-counts, kind="stable")
        sizes, starts = counts[order], (np.cumsum(counts) - counts)[order]
        scores = features @ self.weights
        # Each line's potentials, with the larger one scaled to 1.
        top = np.maximum(scores, 0)
        emit = np.stack([np.exp(-top), np.exp(scores - top)], axis=1)
        moves = np.exp(self.moves)
        forward, backward = np.empty_like(emit), np.ones_like(emit)
        norm = np.ones(len(emit))
        active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(int(sizes[0]) if len(sizes) else 0)]
        for t, n in enumerate(active):  # texts with more than t lines stand first
            at = starts[:n] + t
            value = emit[at] if t == 0 else (forward[at - 1] @ moves) * emit[at]
            norm[at] = value.sum(axis=1)
            forward[at] = value / norm[at][:, None]
        for t in range(len(active) - 2, -1, -1):
            at = starts[: active[t + 1]] + t
            backward[at] = (emit[at + 1] * backward[at + 1]) @ moves.T / norm[at + 1][:, None]
        good = forward * backward
        inner = np.ones(len(emit), dtype=bool)
        inner[starts[sizes > 0]] = False
        at = np.flatnonzero(inner)
        pairs = np.einsum("ia,ab,ib->ab", forward[at - 1], moves, emit[at] * backward[at] / norm[at][:, None])
        return good[:, 1] / good.sum(axis=1), pairs, float(np.log(norm).sum() + top.sum())

    def score(self, texts: list[str]) -> np.ndarray:
        """Quality of each text, from 0 to 1. Empty lines weigh as much as one letter."""
        features, counts, sizes = line_features(texts)
        good, _, _ = self.marginals(with_neighbours(features, counts), counts)
        weights, starts = np.maximum(sizes, 1), np.cumsum(counts) - counts
        return np.clip(np.add.reduceat(good * weights, starts) / np.add.reduceat(weights, starts), 0, 1)


def fit_lines(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 250, decay: float = 1e-3) -> LineModel:
    """Fit the model by gradient steps (Adam) on the conditional likelihood of the labels.

    ``features`` come from `line_features`; ``labels`` has one 0 or 1 per text. Without
    any text the model scores everything 0.5.
    """
    size = 3 * N_FEATURES + 1
    if not len(counts):
        return LineModel(np.zeros(size), np.zeros((2, 2)))
    inputs = with_neighbours(features, counts).astype(np.float64)
    mean, scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
    mean[-1], scale[-1] = 0, 1
    inputs = (inputs - mean) / scale
    truth = np.repeat(labels, counts).astype(np.float64)
    stays = np.array([((counts - 1) * (labels == state)).sum() for state in (0, 1)])
    flat, speed, power = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for step in range(1, steps + 1):
        model = LineModel(flat[:size], flat[size:].reshape(2, 2))
        good, pairs, _ = model.marginals(inputs, counts)
        slope = np.r_[inputs.T @ (truth - good), (np.diag(stays) - pairs).ravel()] / len(truth) - decay * flat
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        flat = flat + 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    weights = flat[:size] / scale
    weights[-1] -= (flat[:size] * mean / scale).sum()
    return LineModel(weights, flat[size:].reshape(2, 2))


def fit(docs: DataFrame, labels: DataFrame, most: int = 6000) -> LineModel:
    """Fit the model on labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null are left out, and
    the best of several labels counts. At most ``most`` of them, chosen by a hash of the
    id, are used: their line features are gathered on the driver.
    """
    known = labels.select(labels["doc_id"].cast("long").alias("labelled"), labels["quality"].cast("int").alias("quality"))
    known = known.dropna().groupBy("labelled").agg(F.max("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("labelled"), "labelled").limit(most)
    rows = id_and_text(docs)
    # The sample has no more than ``most`` rows of two numbers.
    rows = rows.join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select("quality", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for quality, texts in slices(batches):
            features, counts, _ = line_features(texts)
            parts = np.split(features, np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(quality, pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["quality", "lines"])

    found = rows.mapInArrow(run, "quality int, lines binary").toArrow()
    runs, counts, truth = [], [], []
    for quality, lines in zip(found.column(0).to_pylist(), found.column(1).to_pylist()):
        lines = np.frombuffer(lines, np.float32).reshape(-1, N_FEATURES)
        for at in range(0, len(lines), TRAINING_RUN):
            runs.append(lines[at : at + TRAINING_RUN])
            counts.append(len(runs[-1]))
            truth.append(quality)
    features = np.concatenate(runs) if runs else np.empty((0, N_FEATURES), np.float32)
    return fit_lines(features, np.array(counts, dtype=np.int64), np.array(truth))


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id, text_key, score`` for every row of ``docs``; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, keys, texts in slices(batches):
            columns = [pa.array(ids, pa.int64()), pa.array(keys, pa.int64()), pa.array(model.score(texts).astype(np.float64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "score"])

    rows = id_and_text(docs).select("doc_id", text_key("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, score double")


def keep_good(docs: DataFrame, model: LineModel, least: float = 0.3) -> DataFrame:
    """``docs`` without the documents that score below ``least``; columns unchanged."""

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        parts = [model.score(list(texts[at : at + 256])) for at in range(0, len(texts), 256)]
        return pd.Series(np.concatenate(parts) if parts else [])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.where(quality(F.coalesce("row.text", F.lit(""))) >= least).select("row.*")
