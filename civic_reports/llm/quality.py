"""Document quality from learned subword embeddings.

Words and character n-grams are hashed to rows of an embedding table, and one more row stands for a word said twice in
a row, which no list of words can generalise; a document is the average of its rows, and a
softmax layer turns it into class probabilities. Table and layer are learned together by stochastic gradient descent.
As average and layer are linear, a trained model needs one number for every table row, and scoring a text is a lookup
and an average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civic_reports.llm.scoring import class_balance, in_order, labelled_sample, logistic
from civic_reports.llm.words import find_words, span_hashes, text_blocks

BUCKET_BITS = 15
#: The table row after the hashed ones.
REPEATED = 1 << BUCKET_BITS
#: Lengths of the n-grams in bytes of UTF-8.
GRAMS = (3, 5)
DIMENSIONS = 8
EPOCHS = 12
RATE = 0.3
ROWS_PER_CLASS = 1000


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(table rows, bounds of the texts among them) for words, repeats and each length of n-gram, in text order."""
    shift = np.uint64(64 - BUCKET_BITS)
    words = find_words(data, offsets)
    yield (words.hash >> shift).astype(np.int32), words.bounds
    again = np.flatnonzero(words.hash[1:] == words.hash[:-1]) + 1
    again = again[~np.isin(again, words.bounds)]
    yield np.full(len(again), REPEATED, np.int32), np.searchsorted(again, words.bounds)
    for n in GRAMS:
        starts = np.arange(max(0, len(data) - n + 1))
        text_end = np.repeat(offsets[1:], np.diff(offsets))[: len(starts)]
        starts = starts[starts + n <= text_end]
        yield (span_hashes(words.sums, starts, starts + n) >> shift).astype(np.int32), np.searchsorted(starts, offsets)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and labels to bags of table rows with their shares."""
    for batch in batches:
        for low, high, data, offsets in text_blocks(batch.column(1)):
            parts = list(_features(data, offsets))
            rows, shares = [], []
            for i in range(high - low):
                own = np.concatenate([f[b[i] : b[i + 1]] for f, b in parts])
                row, count = np.unique(own, return_counts=True)
                rows.append(row)
                shares.append((count / max(1, len(own))).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), pa.array(rows, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32())),
                 batch.column(2).slice(low, high - low)], names=["doc_id", "rows", "shares", "label"])


@dataclass(frozen=True)
class QualityModel:
    """What is left of a trained model: each table row's part in the log odds, and the bias."""

    weights: np.ndarray
    bias: float

    @property
    def learned(self) -> bool:
        """Whether the examples told the classes apart by anything."""
        return bool(self.weights.any())

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for rows, bounds in _features(data, offsets):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[rows], dtype=np.float64)])
            total += sums[bounds[1:]] - sums[bounds[:-1]]
            count += np.diff(bounds)
        return logistic(total / np.maximum(count, 1) + self.bias)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, prior: float) -> QualityModel:
    """Learn from bags of table rows. `prior` is the log odds of label 1 in the labelled population."""
    rng = np.random.default_rng(1)
    table = rng.normal(0, 0.1, (REPEATED + 1, DIMENSIONS))
    layer, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
    ones = int(labels.sum())
    if not 0 < ones < len(labels):
        return QualityModel(np.zeros(REPEATED + 1, np.float32), prior)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(bags)):
            rows, shares = bags[i]
            mean = shares @ table[rows]
            score = mean @ layer + bias
            odds = np.exp(score - score.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            if len(rows):  # the step is the same for a short and a long text
                table[rows] -= np.outer(shares * (rate / (shares @ shares)), back)
    shift = prior - np.log(ones / (len(labels) - ones))
    return QualityModel((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0] + shift))


def train_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> QualityModel:
    """Learn `labels.quality` (1: good) from the texts of at most `rows_per_class` labelled documents of each class.

    Without examples of both classes the model gives every text the share of label 1.
    """
    sample = labelled_sample(docs, labels, "quality", rows_per_class).mapInArrow(
        _bags, "doc_id long, rows array<int>, shares array<float>, label int").toArrow()
    examples = list(in_order(sample, "rows", "shares", "label"))
    return fit([e[:2] for e in examples], np.array([e[2] for e in examples], int), class_balance(labels, "quality"))
