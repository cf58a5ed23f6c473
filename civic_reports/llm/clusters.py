"""Centroid clustering in whole numbers, with a tournament between centroids in place of distances.

The points halfway between two centroids form a plane. Its normal and threshold are whole numbers, so the sign of one
product says exactly which of the two centroids is nearer. A vector meets the centroids one after the other, and the
nearer one stays: k - 1 products find the nearest of k, and only its distance is worked out. Sums, means and distances
are whole numbers too, so the result depends neither on the order of rows nor on their partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Whole components up to this size keep all products and distances of up to 64 components within 64 bits.
LARGEST = 1 << 27
_COMPONENTS = 64

_PLACED = pa.schema([("vec_id", pa.int64()), ("cluster", pa.int32()), ("distance", pa.int64())])


class Bisectors:
    """The planes halfway between each two centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        norms = (centroids * centroids).sum(1)
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = norms[None] - norms[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of every vector's nearest centroid, the smaller one of two that are equally near, and the squared distance."""
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            nearer = np.einsum("ij,ij->i", self.normals[best, rival], vectors) > self.thresholds[best, rival]
            best[nearer] = rival
        apart = vectors - self.centroids[best]
        return best, np.einsum("ij,ij->i", apart, apart)


def whole_vectors(batch: pa.RecordBatch, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the vectors of a batch that can be clustered, and their components in whole numbers."""
    lists = batch.column(1)
    fits = np.asarray(lists.value_lengths().fill_null(-1)) == components
    lists, ids = lists.filter(pa.array(fits)), np.asarray(batch.column(0).is_valid())[fits]
    values = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, components)
    whole = np.floor(SCALE * values)
    good = ids & (np.abs(whole) <= LARGEST).all(1)
    return batch.column(0).filter(pa.array(fits)).filter(pa.array(good)).to_numpy(), whole[good].astype(np.int64)


def _first_centroids(vectors: DataFrame, k: int, seed: int, components: int) -> np.ndarray:
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = whole_vectors(batch, components)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(list(found), pa.list_(pa.int64()))], names=["vec_id", "whole"])

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.mapInArrow(whole, "vec_id long, whole array<long>").orderBy(drawn, "whole").limit(k).collect()
    return np.array([r.whole for r in rows], np.int64).reshape(-1, components)


def _totals(vectors: DataFrame, planes: Bisectors) -> list[tuple[int, int, list[int]]]:
    """For every centroid the number of its vectors, their summed distances and the sums of their components."""
    k, components = planes.centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, components + 2), object)
        for batch in batches:
            found = whole_vectors(batch, components)[1]
            near, distance = planes.nearest(found)
            for c in np.unique(near):
                own = near == c
                # distances are added in two halves, whose sums fit into 64 bits
                apart = (int((distance[own] >> 32).sum()) << 32) + int((distance[own] & 0xFFFFFFFF).sum())
                totals[c] += [int(own.sum()), apart, *found[own].sum(0).tolist()]
        cells = [(c, i, str(v)) for c, row in enumerate(totals) for i, v in enumerate(row) if v]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*cells) if cells else [[]] * 3, (pa.int32(), pa.int32(), pa.string()))], names=["cluster", "part", "total"])

    rows = (vectors.mapInArrow(summed, "cluster int, part int, total string").groupBy("cluster", "part")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    table = [[0] * (components + 2) for _ in range(k)]
    for r in rows:
        table[r.cluster][r.part] = int(r.total)
    return [(row[0], row[1], row[2:]) for row in table]


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 0, components: int = _COMPONENTS) -> DataFrame:
    """The cluster of every vector: `vec_id`, `cluster`, `distance`, `cluster_inertia`, `inertia`, `centroid_sha256`.

    `vectors` has `vec_id` and `embedding`. Components are multiplied by 1024 and rounded down. The first centroids are
    the `k` vectors whose seeded hashes of the id are smallest. In every round each vector goes to its nearest centroid,
    and a centroid moves to the mean of its vectors, rounded down; one without vectors stays where it is. `distance` is
    squared, `cluster_inertia` and `inertia` are its sums over the cluster and over all.

    Left out are rows without an id and vectors that are null, of another length, or have a component that is null,
    undefined, infinite or beyond 2 ** 17, where distances wouldn't fit into 64 bits. Rows that repeat an id count
    each by itself. With fewer than `k` vectors each of them is a centroid; without any the result is empty.

    Only centroids and sums come to the driver: `k` rows of `components` numbers. Vectors are read again in every round
    rather than kept, so a lost executor costs no more than its own tasks.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    planes = Bisectors(_first_centroids(vectors, k, seed, components))
    for _ in range(rounds if len(planes.centroids) else 0):
        moved = np.array([[s // n for s in sums] if n else old for (n, _, sums), old in zip(_totals(vectors, planes), planes.centroids.tolist())])
        if (moved == planes.centroids).all():  # all further rounds would give the same
            break
        planes = Bisectors(moved)
    inertia = [total for _, total, _ in _totals(vectors, planes)] if len(planes.centroids) else []

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = whole_vectors(batch, components)
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip((ids, *planes.nearest(found)), _PLACED)], schema=_PLACED)

    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in planes.centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return vectors.mapInArrow(placed, "vec_id long, cluster int, distance long").withColumns({
        "cluster_inertia": of_cluster(inertia, "long"), "inertia": F.lit(sum(inertia)).cast("long"), "centroid_sha256": of_cluster(digests, "string")})
