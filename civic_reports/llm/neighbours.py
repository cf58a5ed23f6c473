"""Nearest vectors by inner product, from tiles of an int8 matrix product.

Queries and vectors are dealt into blocks, and each pair of blocks is one task. Components are rounded to int8 with a
scale for every vector. The rounded vectors' products are exact, and the norms of what rounding took away bound how far
the true products can be from them. Only pairs whose upper bound reaches the k-th best so far are computed again from
the original components, in double precision, and kept in a heap for each query, so no neighbour is lost.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and vectors in a block. Each row is sent once for every block of the other side, so large blocks save shuffling.
BLOCK = 16384
#: Queries and vectors whose products a task holds at a time.
TILE = 1024

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


class Rounded:
    """Vectors as whole numbers from -127 to 127 times a scale, with the norms that bound the error."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.scale = np.abs(vectors).max(1) / 127
        whole = np.rint(vectors / self.scale[:, None])
        # products of int8 values are exact in single precision up to a thousand components
        self.whole = whole.astype(np.float32 if vectors.shape[1] <= 1000 else np.float64)
        back = whole * self.scale[:, None]
        self.norm = np.linalg.norm(vectors, axis=1)
        self.back = np.linalg.norm(back, axis=1)
        self.lost = np.linalg.norm(vectors - back, axis=1)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query, vector, product) of the `k` vectors with the largest products for each query, but for its own id."""
    asked, heaps = Rounded(queries), [[] for _ in query_ids]
    for low in range(0, len(ids), TILE):
        own, part = ids[low : low + TILE], Rounded(vectors[low : low + TILE])
        near = (asked.whole @ part.whole.T) * asked.scale[:, None] * part.scale
        error = np.outer(asked.lost, part.norm) + np.outer(asked.back, part.lost) + 1e-12 * np.outer(asked.norm, part.norm)
        same = query_ids[:, None] == own
        least = np.where(same, -np.inf, near - error)
        sure = np.partition(least, -k, axis=1)[:, -k] if len(own) >= k else np.full(len(query_ids), -np.inf)
        reach = np.maximum(sure, [h[0][0] if len(h) == k else -np.inf for h in heaps])
        q, v = np.nonzero((near + error >= reach[:, None]) & ~same)
        for start in range(0, len(q), 1 << 16):
            x, y = q[start : start + (1 << 16)], v[start : start + (1 << 16)]
            products = np.einsum("ij,ij->i", queries[x], part.vectors[y])
            for i, score, name in zip(x.tolist(), products.tolist(), own[y].tolist()):
                if len(heaps[i]) < k:
                    heapq.heappush(heaps[i], (score, -name))
                elif (score, -name) > heaps[i][0]:
                    heapq.heapreplace(heaps[i], (score, -name))
    return [(int(q), -name, score) for q, heap in zip(query_ids, heaps) for score, name in heap]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The `k` nearest other rows of every query row: `query_id`, `rank` from 1, `vec_id`, `score`.

    `vectors` has `vec_id` and `embedding`; `is_query` picks the queries among its rows. Nearness is the inner product;
    ties go to the smaller `vec_id`. Vectors that are null, empty, all zero or hold a null, infinite or undefined
    component take no part, nor do rows without an id. Rows that repeat an id count as one vector, the smallest.
    Vectors are compared with those of the same length; a query with fewer than `k` of them gets all.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(x, lambda c: c != 0)
    usable = (vectors.where("vec_id IS NOT NULL").where(F.coalesce(finite, F.lit(False)))
              .select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("embedding"), is_query.alias("asked"))
              .groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asked").alias("asked")))
    total, asked = usable.agg(F.count("*"), F.count_if("asked")).first()
    lefts, rights = max(1, math.ceil(asked / BLOCK)), max(1, math.ceil(total / BLOCK))
    place, size = F.xxhash64("vec_id"), F.size("embedding").alias("size")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = usable.where("asked").select(size, F.pmod(place, F.lit(lefts)).cast("int").alias("i"), every(rights).alias("j"), "vec_id", "embedding")
    others = usable.select(size, every(lefts).alias("i"), F.pmod(place, F.lit(rights)).cast("int").alias("j"), "vec_id", "embedding")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _FOUND.empty_table()
        ids, block, parts = right["vec_id"].to_numpy(), _matrix(right["embedding"]), [_FOUND.empty_table()]
        for low in range(0, left.num_rows, TILE):
            asked = left.slice(low, TILE)
            found = search_block(asked["vec_id"].to_numpy(), _matrix(asked["embedding"]), ids, block, k)
            parts.append(pa.table([pa.array(c, f.type) for c, f in zip(zip(*found) if found else [[]] * 3, _FOUND)], schema=_FOUND))
        return pa.concat_tables(parts)

    found = (queries.groupBy("size", "i", "j").cogroup(others.groupBy("size", "i", "j"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
