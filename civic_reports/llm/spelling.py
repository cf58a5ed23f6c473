"""Grouping spelling variants: words that differ by one edit, found by scanning sorted word lists.

A letter inserted, deleted or replaced leaves either the first half of a word as it is or the last one. So words are put
into blocks by their first half, and once more, written backwards, by their last. Within a block the rest of the
words is compared by the usual table of edit distances, of which one edit needs only three cells in each row. The
words are sorted, so neighbours share their first letters: the rows for the shared letters are worked out once for
all words that share them. As soon as a row exceeds one edit, the whole range of words is skipped.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_reports.llm.storage import keep

#: Letters of the Latin alphabets of Western Europe; a word is a maximal run of them.
LETTERS = "A-Za-zÀ-ÿ"
#: For `str.translate`: lower-cases a word as it is counted, A to Z alone.
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
#: Texts are taken in pieces of about so many characters, and counts handed on after so many different words.
PIECE = 1 << 20
DISTINCT = 1 << 18
#: Words that are scanned at a time, if their blocks end there, and queries among them.
SCANNED = 1 << 17
QUERIES = 1 << 14


def text_pieces(text: str) -> Iterator[str]:
    """A text in pieces that end between words."""
    gap, low = re.compile(f"[^{LETTERS}]"), 0
    while low < len(text):
        cut = gap.search(text, low + PIECE)
        high = cut.start() if cut else len(text)
        yield text[low:high]
        low = high


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """`word` and `n`: how often each word occurs in all texts. Only A to Z are lower-cased. Null texts have no words."""
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        full = lambda: pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                for piece in text_pieces(text.as_py() or ""):
                    # bytes lower A to Z alone, like CAPITALS; translate() would look up every letter of a text with accents
                    found.update(run.findall(piece.encode().lower().decode()))
                    if len(found) > DISTINCT:
                        yield full()
                        found.clear()
        yield full()

    words = docs.select(F.col("text").cast("string")).mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class SortedBlocks:
    """Sorted words in blocks, as one run of letters, with the number of letters that each shares with the word before it."""

    def __init__(self, blocks: np.ndarray, words: list[str]):
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.length = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.length) - self.length
        fresh = np.concatenate([[True], blocks[1:] != blocks[:-1]])
        first = np.flatnonzero(fresh)
        self.low = first[np.cumsum(fresh) - 1]
        self.high = np.concatenate([first[1:], [len(words)]])[np.cumsum(fresh) - 1]
        self.shared = np.where(fresh, -1, 0)
        same = np.flatnonzero(~fresh)
        for depth in range(int(self.length.max(initial=0))):
            same = same[np.minimum(self.length[same], self.length[same - 1]) > depth]
            same = same[self.letters[self.start[same] + depth] == self.letters[self.start[same - 1] + depth]]
            if not len(same):
                break
            self.shared[same] = depth + 1

    def letter(self, word: np.ndarray, at: int) -> np.ndarray:
        """The words' letters at a place; 0, which no word holds, where they have none."""
        inside = (at >= 0) & (at < self.length[word])
        return np.where(inside, self.letters[np.where(inside, self.start[word] + at, 0)], 0)

    def one_edit_apart(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a word of its block that one edit parts.

        All queries go down the sorted list together. Each state is a query with a range of words that share their first
        `depth` letters, and the table's row for these letters: the edits that turn them into the query's first
        `depth` - 1, `depth` and `depth` + 1 letters.
        """
        low, high, pairs, depth = self.low[query], self.high[query], [], 0
        less, even, more = np.full(len(query), 2), np.zeros(len(query), int), np.ones(len(query), int)
        longer = np.arange(len(self.length))
        while len(query):
            # the first word of a range may end here; then the row holds its distance
            rest = self.length[query] - depth
            edits = np.select([rest == -1, rest == 0, rest == 1], [less, even, more], 2)
            ends = (self.length[low] == depth) & (edits == 1)
            pairs.append((query[ends], low[ends]))
            longer = longer[self.length[longer] > depth]
            first = longer[self.shared[longer] <= depth]
            a, b = np.searchsorted(first, low), np.searchsorted(first, high)
            state = np.repeat(np.arange(len(query)), b - a)
            at = np.arange(len(state)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[state]
            query, low, high = query[state], first[at], np.minimum(np.append(first, len(self.length))[at + 1], high[state])
            letter = self.letters[self.start[low] + depth]
            differs = [letter != self.letter(query, depth + k) for k in (-1, 0, 1)]
            below = np.minimum(less[state] + differs[0], even[state] + 1)
            level = np.minimum(np.minimum(even[state] + differs[1], more[state] + 1), below + 1)
            above = np.minimum(more[state] + differs[2], level + 1)
            near = np.minimum(np.minimum(below, level), above) <= 1
            query, low, high, less, even, more = (x[near] for x in (query, low, high, below, level, above))
            depth += 1
        return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (query, query)


_NEAR = "word string, n long, near string, near_n long"


def _scan(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The near words of every word of some whole blocks."""
    blocks = np.asarray(table["block"])
    words = SortedBlocks(blocks, table["rest"].to_pylist())
    half, size, other, backwards = (np.asarray(table[c]) for c in ("half", "size", "other", "backwards"))
    for start in range(0, len(blocks), QUERIES):
        query, near = words.one_edit_apart(np.arange(start, min(start + QUERIES, len(blocks))))
        # a pair belongs to the blocks of its shorter word, and to the backward ones only if its first halves differ
        own = (np.minimum(size[query], size[near]) // 2 == half[query]) & ~(backwards[query] & (other[query] == other[near]))
        query, near = query[own], near[own]
        found = [table[c].take(pa.array(at)).combine_chunks() for at in (query, near) for c in ("word", "n")]
        yield pa.RecordBatch.from_arrays(found, names=["word", "n", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of a word and one that differs by a single inserted, deleted or replaced letter, both ways round.

    `words` has distinct `word` of two letters at least, and `n`. Each word is sent to four blocks at most. Blocks are as
    large as there are words with the same half; long words, which are the most numerous, have long halves.
    """
    size = F.char_length("word")
    sides = F.explode(F.array(F.struct(F.lit(False).alias("backwards"), F.col("word").alias("text")), F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("text"))))
    halves = words.select("word", "n", size.alias("size"), F.explode(F.array_distinct(F.array(F.shiftright(size, 1), F.shiftright(size - 1, 1)))).alias("half")).where("half > 0")
    sent = halves.select("*", sides.alias("side")).select(
        "word", "n", "size", "half", "side.backwards", F.expr("left(side.text, half)").alias("head"), F.expr("substring(side.text, half + 1)").alias("rest"),
        F.xxhash64(F.expr("left(word, half)")).alias("other")).withColumn("block", F.xxhash64("head", "backwards"))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= SCANNED and waiting[0]["block"][0] != batch["block"][-1]:
                table = pa.Table.from_batches(waiting)
                blocks = np.asarray(table["block"])
                cut = int(np.searchsorted(blocks, blocks[-1]))
                yield from _scan(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
        if waiting:
            yield from _scan(pa.Table.from_batches(waiting))

    return sent.repartition("block").sortWithinPartitions("block", "rest").mapInArrow(scanned, _NEAR)


def last_forms(forms: DataFrame, longest: int) -> DataFrame:
    """`word` and `root`: where the chain of `form`s that starts at `word` ends. No chain has more than `longest` links.

    Every pass doubles the length of chains that are followed.
    """
    roots = keep(forms.select("word", F.col("form").alias("root")))
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = keep(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def group_spellings(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual spelling of every word: `word`, `n`, `n_near`, `form`, `form_n`, `root`.

    Words are runs of Latin letters in the column `text`, with A to Z in lower case, that have `min_length` letters and
    occur `min_count` times in all texts together. Null and empty texts have none; without words the result is empty.
    `n_near` counts the words that are one edit away. The most frequent of them, of equal ones the first in the order of
    code points, is the word's `form` if it occurs at least `ratio` times as often. `root` is the last form of the
    chain of forms that starts at the word; a word without a form is its own root.
    """
    if ratio < 2 or min_length < 2:
        raise ValueError("a form must be at least twice as frequent, and words must have two letters")
    words = keep(count_words(docs, min_length, min_count))
    # usual spellings first, then the order of code points
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    forms = keep(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")))
    most = words.agg(F.max("n")).first()[0] or 1
    # every link of a chain multiplies the count by the ratio
    longest = next(k for k in range(64) if ratio ** (k + 1) * min_count > most)
    roots = last_forms(forms.where("form IS NOT NULL"), longest)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
