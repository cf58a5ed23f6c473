"""Toxic documents by a factorization machine over hashed terms.

Terms are words and word beginnings, which stay the same when a word is inflected, hashed to a fixed number of slots.
Slots whose presence tells the classes of the labelled sample apart become inputs; each has a weight and a short factor
vector, and the product of two inputs' vectors is the weight of their meeting in one text. So an insult next to
the mention of a group can count for more than the two apart. A text is scored whole, and words that say nothing about
toxicity add nothing, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civic_reports.llm.scoring import in_order, labelled_sample, logistic
from civic_reports.llm.words import BASE, NON_LETTERS, find_words, mix, span_hashes, text_blocks

SLOT_BITS = 18
#: Lengths of word beginnings, in bytes of UTF-8.
BEGINNINGS = (4, 5, 6)
FACTORS = 4
MAX_INPUTS = 1024
#: Standard errors by which a term's log odds must differ between the classes.
SIGNIFICANCE = 2.5
EPOCHS = 30
RATE = 0.1
DECAY = 1e-5
#: Log odds of a toxic text that scores assume.
PRIOR = -1.4
ROWS_PER_CLASS = 4000


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of every term, with repeats."""
    words = find_words(data, offsets, NON_LETTERS)
    rows = words.rows()
    texts, slots = [rows], [words.hash]
    for n in BEGINNINGS:
        long = np.flatnonzero(words.end - words.start >= n)
        start = words.start[long]
        texts.append(rows[long])
        slots.append(mix(span_hashes(words.sums, start, start + n) * BASE))
    return np.concatenate(texts), (np.concatenate(slots) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _slot_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in text_blocks(batch.column(1)):
            texts, slots = _terms(data, offsets)
            both = np.unique(texts.astype(np.int64) << SLOT_BITS | slots)
            bounds = np.searchsorted(both >> SLOT_BITS, np.arange(high - low + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), pa.ListArray.from_arrays(pa.array(bounds), pa.array((both & ((1 << SLOT_BITS) - 1)).astype(np.int32))),
                 batch.column(2).slice(low, high - low)], names=["doc_id", "slots", "label"])


@dataclass(frozen=True)
class ToxicityModel:
    """`inputs` has for each slot the number of its input, or -1."""

    inputs: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    @property
    def learned(self) -> bool:
        """Whether the examples told the classes apart by anything."""
        return len(self.weights) > 0

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        texts, slots = _terms(data, offsets)
        which = self.inputs[slots]
        used = which >= 0
        n = len(self.weights)
        both = np.unique(texts[used] * n + which[used]) if n else np.zeros(0, np.int64)
        text, which = (both // n, both % n) if n else (both, both)
        size = len(offsets) - 1
        total = np.bincount(text, self.weights[which], size) + self.bias
        for f in range(self.factors.shape[1]):
            v = self.factors[which, f]
            total += 0.5 * (np.bincount(text, v, size) ** 2 - np.bincount(text, v * v, size))
        return logistic(total)


def choose_inputs(slots: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The slots whose presence differs most surely between the classes, at most `MAX_INPUTS`."""
    seen = np.zeros((2, 1 << SLOT_BITS), np.int32)
    for s, y in zip(slots, labels):
        seen[y, s] += 1
    rows = [int((labels == k).sum()) for k in (0, 1)]
    inside, outside = ([c + 0.5 for c in seen], [n - c + 0.5 for c, n in zip(seen, rows)])
    difference = np.log(inside[1] / outside[1]) - np.log(inside[0] / outside[0])
    surety = np.abs(difference) / np.sqrt(sum(1 / x for x in (*inside, *outside)))
    best = np.argsort(-surety, kind="stable")[:MAX_INPUTS]
    return best[surety[best] >= SIGNIFICANCE]


def fit(slots: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """Learn from sets of slots by mini-batch gradient descent.

    Scores are those of a population in which one text of five is toxic, whatever the sample's share: a missed toxic
    text costs more than a second look at a harmless one.
    """
    inputs = np.full(1 << SLOT_BITS, -1, np.int32)
    ones = int(labels.sum())
    if not 0 < ones < len(labels):
        return ToxicityModel(inputs, np.zeros(0), np.zeros((0, FACTORS)), 0.0)
    chosen = choose_inputs(slots, labels)
    inputs[chosen] = np.arange(len(chosen))
    x = np.zeros((len(slots), len(chosen)), bool)
    for i, s in enumerate(slots):
        which = inputs[s]
        x[i, which[which >= 0]] = 1
    rng = np.random.default_rng(1)
    model = [np.zeros(1), np.zeros(len(chosen)), rng.normal(0, 0.01, (len(chosen), FACTORS))]
    steps = [np.full_like(m, 1e-6) for m in model]
    for _ in range(EPOCHS):
        order = rng.permutation(len(slots))
        for low in range(0, len(order), 64):
            rows = order[low : low + 64]
            part, (bias, w, v) = x[rows].astype(np.float32), model
            meet = part @ v
            error = (logistic(part @ w + 0.5 * (meet**2 - part @ v**2).sum(1) + bias) - labels[rows]) / len(rows)
            back = part.T @ error
            slopes = [error.sum(keepdims=True), back + DECAY * w, part.T @ (error[:, None] * meet) - v * back[:, None] + 10 * DECAY * v]
            for m, s, g in zip(model, steps, slopes):  # steps shrink with the slopes seen, so texts with many inputs can't run away
                s += g * g
                m -= RATE * g / np.sqrt(s)
    bias, w, v = float(model[0][0]), model[1], model[2]
    return ToxicityModel(inputs, w, v, float(bias - np.log(ones / (len(labels) - ones)) + PRIOR))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Learn `labels.toxic` (1: toxic) from the texts of at most `rows_per_class` labelled documents of each class.

    Without examples of both classes the model gives every text 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", rows_per_class).mapInArrow(
        _slot_sets, "doc_id long, slots array<int>, label int").toArrow()
    examples = list(in_order(sample, "slots", "label"))
    return fit([e[0] for e in examples], np.array([e[1] for e in examples], int))
