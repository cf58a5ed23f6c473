"""Words of many texts at once: numpy arrays over an Arrow column's own bytes, without a Python object per word.

A column of texts is one run of UTF-8 bytes. Separators are ASCII, so words can be found on the bytes; a word's
64-bit hash is a difference of running polynomial sums, which costs a few operations per byte whatever the
words' lengths. Texts are taken whole, in blocks of about `BLOCK` bytes, so that memory follows the longest text
and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_powers: tuple[np.ndarray, np.ndarray] | None = None


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so different values stay different)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i for i below n, modulo 2 ** 64."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, BLOCK + 1)
        made = []
        for factor in (BASE, INVERSE):
            row = np.full(size, factor, np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        _powers = (made[0], made[1])
    return _powers


def separator_table(is_word_byte) -> np.ndarray:
    """256 flags: the bytes that part words."""
    return np.array([not is_word_byte(b) for b in range(256)])


#: ASCII white space parts words.
BLANKS = separator_table(lambda b: not (b == 0x20 or 0x09 <= b <= 0x0D))
#: Everything in ASCII but letters parts words; characters beyond ASCII belong to words.
NON_LETTERS = separator_table(lambda b: b >= 0x80 or chr(b).isalpha())
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def text_blocks(column: pa.Array, block: int = BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets of the rows in them) for runs of rows of about `block` bytes.

    A null text counts as empty.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + block, side="right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


@dataclass
class Words:
    """Words of consecutive texts: byte spans, hashes, and the span of word numbers of every text.

    `sums` are the running polynomial sums of `data`, from which any other run of bytes can be hashed.
    """

    data: np.ndarray
    sums: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANKS, lower: bool = True) -> Words:
    """The words of texts that stand one after the other in `data`; `offsets` are the texts' bounds."""
    data = LOWER[data] if lower else data
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = running_sums(BYTE_CODES[data])
    return Words(data, sums, start, end, span_hashes(sums, start, end), np.searchsorted(start, offsets))


def running_sums(codes: np.ndarray) -> np.ndarray:
    """Polynomial sums of the symbols' codes before every position, modulo 2 ** 64."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes) + 1)[0][: len(codes)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the runs of symbols from `start` to before `end`; equal runs have equal hashes."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of `size` words of every text, as sorted hashes, and each text's bounds among them.

    A text with fewer words has the whole sequence as its only shingle; one without words has none.
    """
    count = np.diff(words.bounds)
    per_text = np.where(count == 0, 0, np.maximum(count - size + 1, 1))
    row = np.repeat(np.arange(len(count)), per_text)
    at = words.bounds[:-1][row] + np.arange(len(row)) - (np.cumsum(per_text) - per_text)[row]
    left = words.bounds[1:][row] - at
    total = np.zeros(len(row), np.uint64)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    for k in range(size):
        total = mix(total * BASE + np.where(left > k, padded[at + k], np.uint64(k + 1)))
    edges = np.concatenate([[0], np.cumsum(per_text)])
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        total[a:b].sort()
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (total[1:] != total[:-1])
    row, total = row[fresh], total[fresh]
    return total, np.searchsorted(row, np.arange(len(count) + 1))
