"""Reproducible shuffling of a table into shards: a seeded permutation of row numbers gives every row its shard and slot.

Rows are numbered in the order of a key, however the table is partitioned. A Feistel network shuffles the whole numbers
below the next power of four; a number that lands outside the table is shuffled on until it falls inside ("cycle
walking"). What results is a permutation of the row numbers alone, which is computed for each row by itself and runs
backwards too, so one can say which row stands at a place without looking at any other row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_reports.llm.storage import keep
from civic_reports.llm.words import mix

ROUNDS = 6
#: `monotonically_increasing_id` counts rows within a partition in its lower bits.
_ROW_BITS = 33


class Permutation:
    """A seeded shuffle of the whole numbers below `size`."""

    def __init__(self, size: int, seed: int = 0):
        self.size = size
        self.bits = np.uint64(max(1, (max(size - 1, 0).bit_length() + 1) // 2))
        self.mask = (np.uint64(1) << self.bits) - np.uint64(1)
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([seed], np.int64).view(np.uint64)))

    def _shuffle(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.bits, x & self.mask
        for key in self.keys:
            left, right = right, left ^ (mix(right ^ key) & self.mask)
        return left << self.bits | right

    def _unshuffle(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.bits, x & self.mask
        for key in self.keys[::-1]:
            left, right = right ^ (mix(left ^ key) & self.mask), left
        return left << self.bits | right

    def _walk(self, x: np.ndarray, step) -> np.ndarray:
        x = step(np.asarray(x).astype(np.uint64))
        while len(outside := np.flatnonzero(x >= self.size)):
            x[outside] = step(x[outside])
        return x.astype(np.int64)

    def place(self, number: np.ndarray) -> np.ndarray:
        """The places to which row numbers are shuffled."""
        return self._walk(number, self._shuffle)

    def number(self, place: np.ndarray) -> np.ndarray:
        """The row numbers that stand at places."""
        return self._walk(place, self._unshuffle)


def in_order(rows: DataFrame, key: str) -> DataFrame:
    """The rows sorted by `key` over all partitions, written to the shared folder.

    Null keys come first. Rows of one key are sorted by the hash of all their columns. Only rows that are alike in
    every column may change places between runs, and these are spread over partitions like any others.
    """
    every = rows.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.xxhash64(*rows.columns).alias("hash"), F.monotonically_increasing_id().alias("read"))
    return keep(every.repartitionByRange("key", "hash", "read").sortWithinPartitions("key", "hash", "read").select("row.*"))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """Every row with its `shard` (from 0) and its `slot` in it (from 0, without gaps).

    The rows' order by `key` and `seed` decide alone, so another run, cluster or partitioning gives the same shards. Their
    sizes differ by one row at most; with fewer rows than shards, some stay empty. Columns may hold nulls, keys may
    repeat, and columns of the names `shard` and `slot` are replaced. Maps can't be hashed, so no column may be one.

    What is sorted and written is all that `rows` holds: leave out texts when only the places are asked for.
    """
    ordered = in_order(rows.drop("shard", "slot"), key)
    sizes = {r.part: r["count"] for r in ordered.select(F.spark_partition_id().alias("part")).groupBy("part").count().collect()}
    before = np.concatenate([[0], np.cumsum([sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)])])
    order = Permutation(int(before[-1]), seed)

    @F.pandas_udf("long")
    def place(read: pd.Series) -> pd.Series:
        read = read.to_numpy()
        return pd.Series(order.place(before[read >> _ROW_BITS] + (read & (1 << _ROW_BITS) - 1)))

    placed = ordered.select(F.struct("*").alias("row"), place(F.monotonically_increasing_id()).alias("place"))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias("shard"), F.expr(f"place div {int(shards)}").alias("slot"))


def row_number_at(order: Permutation, shards: int, shard: int, slot: int) -> int:
    """The number, in the order of keys, of the row that stands in a slot of a shard."""
    return int(order.number(np.array([slot * shards + shard]))[0])


def write_shards(placed: DataFrame, folder: str, max_records: int = 1_000_000) -> None:
    """Write the shards below `folder`, one folder for each, their rows in the order of slots within and across files."""
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.option("maxRecordsPerFile", max_records).partitionBy("shard").parquet(folder))
