"""Finding benchmark items inside documents by their rarest shingles.

A text and an item are compared as bags of five-word shingles. A stretch of text that is similar enough to an item lacks
at most a quarter of the item's shingles, so of any choice of more than a quarter it has at least one. Every item is
entered by such a choice, the shingles that the fewest items share, and every text is looked up in these entries. So no
match is missed, wherever words were changed. Around the places found, the exact similarity of all windows as
long as the item is taken from running sums. Items too short for a shingle are looked up as whole word sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_reports.llm.words import BASE, Words, find_words, mix, separator_table, text_blocks

SHINGLE_WORDS = 5
PERCENT = 75
#: Items in one index, which every task holds; a larger benchmark takes several passes over the documents.
ITEMS_PER_PASS = 20_000
#: Leading bits of a shingle's hash that tell most shingles of the texts apart from the entries.
FILTER_BITS = 24

#: Letters, digits and characters beyond ASCII make words, so punctuation and layout don't hide a copy.
SEPARATORS = separator_table(lambda b: b >= 0x80 or chr(b).isalnum())

_MATCH = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def _runs(words: Words, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hash of the shingle of `size` words from each word on; those that reach into the next text aren't used."""
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    total = np.zeros(len(words.hash), np.uint64)
    for k in range(size):
        total = mix(total * BASE + padded[k : k + len(total)])
    return total


def shared_shingles(item: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How many shingles the window from each place of `text` on, as long as `item`, has in common with it.

    A shingle counts as often as it occurs in both. So of a shingle that the item has k times, a place counts for the
    windows that begin behind the k-th occurrence before it.
    """
    values, times = np.unique(item, return_counts=True)
    which = np.minimum(np.searchsorted(values, text), len(values) - 1)
    at = np.flatnonzero(values[which] == text)
    at = at[np.argsort(which[at], kind="stable")]
    kind = which[at]
    earlier = np.arange(len(at)) - times[kind]
    same = (earlier >= 0) & (kind[np.maximum(earlier, 0)] == kind)
    first = np.maximum(np.where(same, at[np.maximum(earlier, 0)] + 1, 0), at - len(item) + 1)
    steps = np.bincount(first, minlength=len(text) + 1) - np.bincount(at + 1, minlength=len(text) + 1)
    return np.cumsum(steps)[:-1]


class ItemIndex:
    """Benchmark items by their rarest shingles."""

    def __init__(self, ids: list[int], texts: list[str | None], least_words: int = 1):
        self.ids, self.shingles, short = [], [], []
        for low, high, data, offsets in text_blocks(pa.array(texts, pa.large_string())):
            words = find_words(data, offsets, SEPARATORS)
            runs = _runs(words)
            for i in range(high - low):
                a, b = int(words.bounds[i]), int(words.bounds[i + 1])
                if b - a < max(least_words, 1):
                    continue
                if b - a >= SHINGLE_WORDS:
                    self.ids.append(ids[low + i])
                    self.shingles.append(runs[a : b - SHINGLE_WORDS + 1].copy())
                else:
                    short.append((ids[low + i], b - a, _runs(words, b - a)[a]))
        self.short_sizes = [size for _, size, _ in short]
        self.short = {}
        for size in set(self.short_sizes):
            whole = sorted((run, len(self.ids) + k) for k, (_, n, run) in enumerate(short) if n == size)
            self.short[size] = np.array([r for r, _ in whole], np.uint64), np.array([k for _, k in whole])
        self.ids += [i for i, _, _ in short]
        none = np.zeros(0, np.uint64)
        values, items_with = np.unique(np.concatenate([none, *map(np.unique, self.shingles)]), return_counts=True)
        entries, owners = [none], [np.zeros(0, np.int64)]
        for item, own in enumerate(self.shingles):
            rarest = own[np.argsort(items_with[np.searchsorted(values, own)], kind="stable")]
            entries.append(np.unique(rarest[: len(own) * (100 - PERCENT) // 100 + 1]))
            owners.append(np.full(len(entries[-1]), item))
        entries, owners = np.concatenate(entries), np.concatenate(owners)
        order = np.argsort(entries, kind="stable")
        self.entries, self.owners = entries[order], owners[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.entries >> np.uint64(64 - FILTER_BITS)] = True

    def n_words(self, item: int) -> int:
        full = len(self.shingles)
        return len(self.shingles[item]) + SHINGLE_WORDS - 1 if item < full else self.short_sizes[item - full]

    def places(self, words: Words, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, word) of every shingle of the texts that an item is entered by, in this order."""
        at = np.flatnonzero(self.filter[runs >> np.uint64(64 - FILTER_BITS)])
        return self._look_up(self.entries, self.owners, words, runs, at, SHINGLE_WORDS)

    def short_places(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(text, item, word) of the first place of every short item in each text."""
        for size, (entries, owners) in self.short.items():
            runs = _runs(words, size)
            text, item, at = self._look_up(entries, owners, words, runs, np.flatnonzero(np.isin(runs, entries)), size)
            first = np.ones(len(at), bool)
            first[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1])
            yield from zip(text[first].tolist(), item[first].tolist(), at[first].tolist())

    @staticmethod
    def _look_up(entries: np.ndarray, owners: np.ndarray, words: Words, runs: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text = np.searchsorted(words.bounds, at, side="right") - 1
        inside = at + size <= words.bounds[text + 1]
        at, text = at[inside], text[inside]
        first = np.searchsorted(entries, runs[at])
        many = np.searchsorted(entries, runs[at], side="right") - first
        item = owners[np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)]
        at, text = np.repeat(at, many), np.repeat(text, many)
        order = np.lexsort((at, item, text))
        return text[order], item[order], at[order]

    def matches(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """(text, item, first word, similarity) of the most similar window for each text and item."""
        for text, item, at in self.short_places(words):
            yield text, item, at - int(words.bounds[text]), 1.0
        runs = _runs(words)
        texts, items, at = self.places(words, runs)
        if not len(at):
            return
        sizes = np.array([len(s) for s in self.shingles])[items]
        # places of one text and item whose windows overlap are looked at together
        fresh = np.ones(len(at), bool)
        fresh[1:] = (texts[1:] != texts[:-1]) | (items[1:] != items[:-1]) | (at[1:] - at[:-1] >= 2 * sizes[1:])
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(at)) - 1
        best: dict[tuple[int, int], tuple[int, float]] = {}
        for t, item, a, b in zip(texts[first].tolist(), items[first].tolist(), at[first].tolist(), at[last].tolist()):
            size, start, end = len(self.shingles[item]), int(words.bounds[t]), int(words.bounds[t + 1]) - SHINGLE_WORDS + 1
            low, high = max(start, a - size + 1), min(end, b + size)
            shared = shared_shingles(self.shingles[item], runs[low:high])[: b - low + 1]
            both = size + np.minimum(size, end - low - np.arange(len(shared))) - shared
            alike = shared / both
            k = int(alike.argmax())
            if 100 * shared[k] >= PERCENT * both[k] and alike[k] > best.get((t, item), (0, 0.0))[1]:
                best[t, item] = (low + k - start, float(alike[k]))
        for (t, item), (place, alike) in best.items():
            yield t, item, place, alike


def _matcher(index: ItemIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()),
                        ("n_words", pa.int64()), ("similarity", pa.float64())])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, offsets in text_blocks(batch.column(1)):
                rows = [(batch.column(0)[low + t].as_py(), index.ids[item], start, index.n_words(item), alike)
                        for t, item, start, alike in index.matches(find_words(data, offsets, SEPARATORS))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)

    return match


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """Documents that contain a benchmark item: `doc_id`, `item_id`, `first_word`, `n_words`, `similarity`.

    A match is a window as long as the item whose five-word shingles, weighted by their counts, have a Jaccard
    similarity of at least 0.75 to the item's; at the end of a text, windows are as long as what is left of it. The most
    similar window of each document and item is returned, with its position in words. Items of fewer than five words
    match where all their words stand in a row; those of fewer than `least_words` aren't looked for. Letters A-Z are
    lower-cased, and ASCII punctuation and white space part words. Reads `doc_id` and `text` of `docs`, `item_id` and
    `text` of `benchmark`.

    Null and empty texts match nothing. Repeated documents and items each give their own rows. Items are read in passes
    of `ITEMS_PER_PASS`, which bounds what a task holds.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect() if passes > 1 else items.collect()
        rows = texts.mapInArrow(_matcher(ItemIndex([r[0] for r in part], [r[1] for r in part], least_words)), _MATCH)
        found = rows if found is None else found.union(rows)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents that contain no benchmark item of at least `least_words` words, with all their columns.

    Shorter items are words and phrases that any text may hold. Rows without an id are kept.
    """
    leaked = benchmark_matches(docs, benchmark, least_words).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.col("doc_id") == F.col("_leaked"), "left_anti")
