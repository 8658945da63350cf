"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  A line's score comes from its own look
and that of its neighbours, and the chain lets neighbouring lines agree.  The
model is trained on labelled documents, whose lines all take the document's
label.  A document's quality is the mean of its lines' forward-backward
marginals, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfold.llm.flat_text import GOLDEN, SPACE, find_words, mix, pieces, range_hashes, text_arrays
from trackfold.llm.labelled import in_fold, training_sample

#: Labelled documents that the model is trained on, at most.
TRAINING_DOCUMENTS = 4000
STEPS, RATE, PENALTY = 200, 0.1, 1e-3

_BYTES = np.arange(256)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_WIDE = _BYTES >= 128
_MARK = ~(_LOWER | _UPPER | _DIGIT | _WIDE | SPACE)
_STOP = np.isin(_BYTES, list(b".,;:?"))


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of some texts, the lines' byte lengths, and the first line of each text.

    A text has one line more than it has line feeds, so an empty text has one empty line.
    """
    feeds = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([offsets[:-1], feeds]), kind="stable")
    first = np.concatenate([[0], np.cumsum(np.diff(np.searchsorted(feeds, offsets, "right")) + 1)])
    # A feed that ends a text opens an empty line at the next text's start, before that text's own line.
    ends = np.append(starts[1:], len(data))
    size = ends - starts

    def count(of: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(of)])
        return (sums[ends] - sums[starts]).astype(float)

    kinds = [count(table[data]) for table in (_LOWER, _UPPER, _DIGIT, _WIDE, _MARK & ~_STOP, _STOP)]
    words = find_words(data, offsets)
    word = range_hashes(data, words.starts, words.ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    again = np.zeros(len(word), dtype=bool)
    known = np.zeros(len(word), dtype=bool)
    if len(word) > 1:
        same_text = text[1:] == text[:-1]
        again[1:] = (word[1:] == word[:-1]) & same_text
        pair = mix(word[:-1] * GOLDEN + word[1:] + text[1:].astype(np.uint64))
        order = np.argsort(pair, kind="stable")
        known[1:][order[1:]] = pair[order[1:]] == pair[order[:-1]]
        known[1:] &= same_text
    line_words = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)

    def per_word(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        total = sums[np.searchsorted(words.starts, ends)] - sums[np.searchsorted(words.starts, starts)]
        return total / np.maximum(line_words, 1)

    letters = np.maximum(kinds[0] + kinds[1], 1)
    own = np.column_stack(
        [
            *(k / np.maximum(size, 1) for k in kinds),
            kinds[1] / letters,
            kinds[4] / np.maximum(line_words, 1),
            per_word(again),
            per_word(known),
            np.log1p(size),
            np.log1p(line_words),
            np.minimum(size / np.maximum(line_words, 1), 40) / 10,
        ]
    )
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    edge_before, edge_after = np.zeros(len(own)), np.zeros(len(own))
    edge_before[first[:-1]], edge_after[first[1:] - 1] = 1, 1
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    features = np.column_stack([np.ones(len(own)), own, before, after, edge_before, edge_after])
    return features, size, first


@dataclass
class Chain:
    """Weights of the lines' features and of the four transitions between bad (0) and good (1)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights


def _pass(score: np.ndarray, first: np.ndarray, moves: np.ndarray, step: int) -> np.ndarray:
    """Log odds that each line hears from its neighbour, forwards (``step`` 1) or backwards (-1)."""
    heard = np.zeros(len(score))
    lines = np.diff(first)
    order = np.argsort(-lines, kind="stable")
    start = (first[:-1] if step > 0 else first[1:] - 1)[order]
    alive = np.searchsorted(-lines[order], -np.arange(lines.max(initial=0)), "left")  # texts with more than t lines
    for t in range(1, lines.max(initial=0)):
        at = start[: alive[t]] + t * step
        told = heard[at - step] + score[at - step]
        heard[at] = np.logaddexp(told + moves[1, 1], moves[0, 1]) - np.logaddexp(told + moves[1, 0], moves[0, 0])
    return heard


def forward_backward(score: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marginal log odds of every line, and the forward and backward messages."""
    forward, backward = _pass(score, first, moves, 1), _pass(score, first, moves.T, -1)
    return score + forward + backward, forward, backward


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


def train(features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> Chain:
    """Fit the chain by gradient steps on the conditional likelihood; every document weighs the same."""
    lines = np.diff(first)
    mean, scale = features.mean(axis=0), features.std(axis=0)
    mean[scale == 0], scale[scale == 0] = 0, 1
    x = (features - mean) / scale
    weight = np.repeat(1 / lines, lines) / len(lines)
    truth = np.repeat(labels, lines).astype(float)
    inner = np.ones(len(x), dtype=bool)
    inner[first[1:] - 1] = False
    here = np.flatnonzero(inner)
    value = np.zeros(x.shape[1] + 4)
    speed, size = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, STEPS + 1):
        w, moves = value[:-4], value[-4:].reshape(2, 2)
        score = x @ w
        odds, forward, backward = forward_backward(score, first, moves)
        slope = x.T @ (weight * (truth - probability(odds)))
        left, right = (score + forward)[here], (score + backward)[here + 1]
        joint = np.stack([moves[a, b] + a * left + b * right for a in (0, 1) for b in (0, 1)])
        joint = np.exp(joint - joint.max(axis=0))
        joint /= joint.sum(axis=0)
        seen = np.stack([(truth[here] == a) * (truth[here + 1] == b) for a in (0, 1) for b in (0, 1)])
        gradient = np.concatenate([slope, (seen - joint) @ weight[here]]) - PENALTY * value
        speed = 0.9 * speed + 0.1 * gradient
        size = 0.99 * size + 0.01 * gradient**2
        value = value + RATE * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return Chain(mean, scale, value[:-4], value[-4:].reshape(2, 2))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_arrays(batch.column(1))
        for i, j in pieces(offsets):
            features, _, first = line_features(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            raw = [features[a:b].astype(np.float64).tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(raw, pa.binary())], names=["_label", "_lines"])


def train_quality(docs: DataFrame, labels: DataFrame, held_out: Column, most: int = TRAINING_DOCUMENTS) -> Chain | None:
    """Train on at most ``most`` documents of ``labels.quality`` outside the held-out fold; None without any."""
    sample = training_sample(docs, labels, "quality", held_out, most)
    rows = sample.mapInArrow(_sample_features, "_label int, _lines binary").collect()
    if not rows:
        return None
    width = len(line_features(np.zeros(0, dtype=np.uint8), np.zeros(2, dtype=np.int64))[0][0])
    lines = [np.frombuffer(r["_lines"]).reshape(-1, width) for r in rows]
    first = np.concatenate([[0], np.cumsum([len(x) for x in lines])])
    return train(np.concatenate(lines), first, np.array([r["_label"] for r in rows]))


def score_quality(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``lines`` to ``doc_id``, for every whole text; without a model the score is 0.5.

    Null counts as empty, and an empty text is one empty line.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_arrays(batch.column(1))
            for i, j in pieces(offsets):
                features, size, first = line_features(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                good = np.full(len(size), 0.5)
                if chain is not None:
                    good = probability(forward_backward(chain.scores(features), first, chain.moves)[0])
                weight = np.maximum(size, 1)
                total = np.add.reduceat(weight * good, first[:-1]) / np.add.reduceat(weight, first[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(np.clip(total, 0, 1)), pa.array(np.diff(first))],
                    names=["doc_id", "score", "lines"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, lines long"
    )


def quality_report(spark, folder: str, folds: int = 4, fold: int = 2, keep_from: float = 0.7) -> DataFrame:
    """Quality of every document by a model that never saw the held-out fold's labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = in_fold(F.col("doc_id"), folds, fold)
    scored = score_quality(docs, train_quality(docs, labels, held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= keep_from).cast("int").alias("predicted"), "lines"
    )
