"""Near-duplicate documents: MinHash bands, signatures compared with early stopping, exact confirmation.

The signature of a document holds `BANDS * BAND_ROWS` minimum hashes of its distinct word shingles. Documents that
agree on a whole band share a bucket; at the similarity looked for, two documents miss all 32 buckets with a
probability of 5e-6. Work within a bucket is linear where it can be:

1. Equal shingle sets are one *set* from the start, so exact copies cost nothing further.
2. Every set of a bucket is compared with the bucket's leaders, the sets with the smallest and the largest id.
3. Each set takes the smallest set that these links lead to within a few steps as its label. Sets of one label are
   connected and need no comparison with each other. What is left of a bucket, the sets whose label isn't that of its
   first leader, is compared with the rest in tiles of bounded size spread over tasks.
4. The remaining links join labels, not sets. Connected components are sought once, among these few.

A comparison reads the signatures in batches of `BATCH` and stops as soon as the posterior probability of a link, given
the agreement so far, is below `miss`. What remains is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_reports.llm.components import connected_components
from civic_reports.llm.storage import keep
from civic_reports.llm.words import BASE, find_words, mix, shingles, text_blocks

SHINGLE_WORDS = 5
PERCENT = 75
BANDS = 32
BAND_ROWS = 4
BATCH = 32
MISS = 1e-6
#: A side of a tile holds about so many sets and so many shingles.
TILE = 512
TILE_SHINGLES = 1 << 18
#: Labels follow links over up to 2 ** LABEL_PASSES steps.
LABEL_PASSES = 2

_ROW = "_id_and_text"
_SIGNATURE = "doc_id long, n_shingles long, high long, low long, bands array<long>, codes binary"


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def _set_keys(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that name each set of hashes."""
    sums = []
    for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
        running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)])
        sums.append(_signed(running[bounds[1:]] - running[bounds[:-1]]))
    return sums[0], sums[1]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count = BANDS * BAND_ROWS
    factors = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    masks = mix(np.arange(1001, count + 1001, dtype=np.uint64))
    for batch in batches:
        for low, high, data, offsets in text_blocks(batch.column(1)):
            hashes, bounds = shingles(find_words(data, offsets), SHINGLE_WORDS)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            codes = np.zeros((len(full), count), np.uint8)
            bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), 1))
            for k in range(count if len(full) else 0):
                least = mix(np.minimum.reduceat((hashes ^ masks[k]) * factors[k], bounds[full]))
                codes[:, k] = least >> np.uint64(56)
                band = k // BAND_ROWS
                bands[:, band] = mix(bands[:, band] * BASE + least)
            has = np.zeros(high - low + 1, np.int32)
            has[1:] = np.cumsum(sizes > 0)
            first, second = _set_keys(hashes, bounds)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(low, high - low), pa.array(sizes.astype(np.int64)), pa.array(first),
                pa.array(second), pa.ListArray.from_arrays(pa.array(has * np.int32(BANDS)), pa.array(_signed(bands).ravel())),
                pa.BinaryArray.from_buffers(pa.binary(), high - low, [None, pa.py_buffer(has * np.int32(count)), pa.py_buffer(codes.tobytes())]),
            ], names=["doc_id", "n_shingles", "high", "low", "bands", "codes"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in text_blocks(batch.column(1)):
            hashes, bounds = shingles(find_words(data, offsets), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(low, high - low),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(_signed(hashes))),
            ], names=["id", "shingles"])


def least_agreement(compared: int, share: float, miss: float) -> int:
    """The fewest equal minimum hashes out of `compared` that leave a link at least `miss` probable.

    With a uniform prior the similarity after m of n agreements follows Beta(m + 1, n - m + 1), whose upper tail at
    `share` is a binomial sum.
    """
    tail = 0.0
    for m in range(compared + 1):
        tail += math.comb(compared + 1, m) * share**m * (1 - share) ** (compared + 1 - m)
        if tail >= miss:
            return m
    return compared


def _likely(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, miss: float) -> np.ndarray:
    """Which of the pairs (a[x], b[y]) of signatures may be links, read batch by batch."""
    alive, agreed = np.arange(len(x)), np.zeros(len(x), np.int32)
    for start in range(0, a.shape[1], BATCH):
        part = slice(start, start + BATCH)
        agreed = agreed + (a[x[alive], part] == b[y[alive], part]).sum(1, dtype=np.int32)
        good = agreed >= least_agreement(start + BATCH, PERCENT / 100, miss)
        alive, agreed = alive[good], agreed[good]
    return alive


def _matrix(codes: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), BANDS * BAND_ROWS)


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (a, b, codes of a, codes of b): keep the likely ones."""
    for batch in batches:
        for low in range(0, batch.num_rows, 1 << 14):
            part = batch.slice(low, 1 << 14)
            n = np.arange(part.num_rows)
            good = pa.array(_likely(_matrix(part.column(2)), _matrix(part.column(3)), n, n, MISS))
            yield pa.RecordBatch.from_arrays([part.column(0).take(good), part.column(1).take(good)], names=["a", "b"])


_TILE = ["bucket", "i", "j"]


def _likely_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a tile's key, its band and two lists of sets: the sets on either side that have a likely link across.

    A pair that shares several buckets is looked at in the first of them only; the buckets' own hashes tell which that is.
    """
    for batch in batches:
        found = [np.zeros((5, 0), np.int64)]
        for bucket, i, j, band, left, right in zip(*(batch.column(k).to_pylist() for k in range(4)), batch.column(4), batch.column(5)):
            left, right = left.values, right.values
            if left is None or right is None or not len(left) or not len(right):
                continue
            a, b = left.field("id").to_numpy(), right.field("id").to_numpy()
            tied = right.field("tied").to_numpy(zero_copy_only=False)
            classes = [side.field("component").to_numpy() for side in (left, right)]
            x, y = np.nonzero((tied | (b > a[:, None])) & (classes[0][:, None] != classes[1]))
            codes = _matrix(left.field("codes")), _matrix(right.field("codes"))
            bands = [side.field("bands").flatten().to_numpy().reshape(-1, BANDS) for side in (left, right)]
            ids = []
            for low in range(0, len(x), 1 << 16):
                p, q = x[low : low + (1 << 16)], y[low : low + (1 << 16)]
                good = _likely(*codes, p, q, MISS)
                good = good[(bands[0][p[good]] == bands[1][q[good]]).argmax(1) == band]
                ids += [np.stack([a[p[good]], classes[0][p[good]]]), np.stack([b[q[good]], classes[1][q[good]]])]
            ids = np.unique(np.concatenate(ids, axis=1), axis=1) if ids else np.zeros((2, 0), np.int64)
            found.append(np.concatenate([np.repeat([[bucket], [i], [j]], ids.shape[1], axis=1), ids]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], names=[*_TILE, "id", "component"])


def _links_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a list of sets with their shingles: the pairs of components that links between the sets connect."""
    for batch in batches:
        found = [np.zeros((2, 0), np.int64)]
        for sets in batch.column(0):
            ids, component, lists = (sets.values.field(name) for name in ("id", "component", "shingles"))
            ids, component, sizes = ids.to_numpy(), component.to_numpy(), np.diff(lists.offsets.to_numpy())
            _, which, count = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
            owner, common = np.repeat(np.arange(len(ids)), sizes), count > 1
            column = np.where(common, np.cumsum(common) - 1, -1)[which]
            shared = np.zeros((len(ids), len(ids)), np.float32)
            for low in range(0, int(common.sum()), 1 << 12):
                part = (column >= low) & (column < low + (1 << 12))
                has = np.zeros((len(ids), 1 << 12), np.float32)
                has[owner[part], column[part] - low] = 1
                shared += has @ has.T
            link = 100 * shared >= PERCENT * (sizes[:, None] + sizes - shared)
            x, y = np.nonzero(link & (component[:, None] < component))
            found.append(np.unique(np.stack([component[x], component[y]]), axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], names=["a", "b"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of ids whose full shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= PERCENT * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _labels(links: DataFrame) -> DataFrame:
    """`id` and `component`: the smallest id that an id with a smaller neighbour reaches by going from smallest neighbour to
    smallest neighbour, up to 2 ** LABEL_PASSES times."""
    labels = links.groupBy(F.greatest("a", "b").alias("id")).agg(F.min(F.least("a", "b")).alias("component"))
    for _ in range(LABEL_PASSES):
        labels = keep(labels)
        labels = labels.join(labels.toDF("component", "further"), "component", "left").select("id", F.coalesce("further", "component").alias("component"))
    return keep(labels)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Class of near-duplicates of every row of `docs` (columns `doc_id` and `text`; others are not read).

    Words are parted by ASCII white space after lower-casing A-Z. A document is the set of its distinct runs of five
    words, or its whole word sequence if it has fewer; two documents are linked if their sets have a Jaccard
    similarity of at least 0.75. Columns: `doc_id`, `n_shingles`, `component_id` (the smallest id reachable over
    links, itself included) and `kept` (whether the document is that one).

    A null or blank text has no shingles and links with nothing. Every input row gives one row; rows that repeat an id
    are linked by their own texts. A row without an id is linked with nothing: its component is null and it is kept.
    """
    signed = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                  .mapInArrow(_signatures, _SIGNATURE))
    linkable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = keep(linkable.groupBy("high", "low").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"),
                                                     F.first("codes").alias("codes"), F.first("n_shingles").alias("n_shingles")))
    codes = sets.select("id", "codes")

    entries = sets.select("id", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    leaders = entries.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    members = keep(entries.join(leaders, "bucket"))

    involved = members.select(F.col("id").alias("doc_id")).distinct()
    shingle_sets = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                        .join(involved, "doc_id", "left_semi").mapInArrow(_shingle_sets, "id long, shingles array<long>"))

    def likely(pairs: DataFrame) -> DataFrame:
        return (pairs.join(codes.toDF("a", "x"), "a").join(codes.toDF("b", "y"), "b").select("a", "b", "x", "y")
                .mapInArrow(_likely_pairs, "a long, b long"))

    stars = members.select(F.explode(F.array("leader", "last")).alias("a"), F.col("id").alias("b")).where("a <> b")
    stars = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    to_leader = keep(_confirmed(likely(stars), shingle_sets))

    known = _labels(to_leader)
    # kept in narrow rows: it is read three times, and large plans cost the driver memory
    rest = keep(members.where("id <> leader AND id <> last").join(known, "id", "left")
                .join(known.toDF("leader", "first"), "leader", "left")
                .select("bucket", "band", "id", "n_shingles", F.coalesce("component", "id").alias("component"), F.coalesce("first", "leader").alias("first"))
                .withColumn("tied", F.col("component") == F.col("first")).drop("first"))
    loose = lambda c: F.sum(F.when(~F.col("tied"), c).otherwise(0))
    parts = lambda n, shingles: F.ceil(F.greatest(n / TILE, shingles / TILE_SHINGLES))
    sizes = (rest.groupBy("bucket").agg(parts(loose(F.lit(1)), loose(F.col("n_shingles"))).alias("lefts"),
                                        parts(F.count("*"), F.sum("n_shingles")).alias("rights"), F.count("*").alias("total"))
             .where("lefts > 0 AND total > 1").drop("total"))
    rest = rest.join(sizes, "bucket").join(sets.select("id", "codes", "bands"), "id")
    place = F.xxhash64("id")
    item = F.struct("id", "component", "tied", "codes", "bands").alias("item")
    left = rest.where("NOT tied").select("bucket", "band", F.pmod(place, "lefts").alias("i"), F.explode(F.sequence(F.lit(0), F.col("rights") - 1)).alias("j"), F.lit(True).alias("is_left"), item)
    right = rest.select("bucket", "band", F.explode(F.sequence(F.lit(0), F.col("lefts") - 1)).alias("i"), F.pmod(place, "rights").alias("j"), F.lit(False).alias("is_left"), item)
    tiles = left.union(right).groupBy("bucket", "i", "j", "band").agg(
        F.collect_list(F.when(F.col("is_left"), F.col("item"))).alias("left"),
        F.collect_list(F.when(~F.col("is_left"), F.col("item"))).alias("right"))
    in_tiles = keep(tiles.mapInArrow(_likely_in_tiles, "bucket long, i long, j long, id long, component long"))
    in_tiles = in_tiles.join(shingle_sets, "id").groupBy(*_TILE).agg(F.collect_list(F.struct("id", "component", "shingles")).alias("sets"))
    across = in_tiles.select("sets").mapInArrow(_links_in_tiles, "a long, b long").distinct()

    for end in ("a", "b"):
        to_leader = to_leader.join(known.toDF(end, f"label_{end}"), end, "left").withColumn(f"label_{end}", F.coalesce(f"label_{end}", end))
    joined = connected_components(keep(across).union(to_leader.select("label_a", "label_b").where("label_a <> label_b")))
    labelled = sets.select("high", "low", "id").join(known, "id", "left").select("high", "low", F.coalesce("component", "id").alias("label"))
    named = labelled.join(joined.toDF("label", "component"), "label", "left").select("high", "low", F.coalesce("component", "label").alias("component"))
    out = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("high")).alias("high"), "low")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (out.join(named, ["high", "low"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents of `docs` that stand for their class of near-duplicates, with all columns.

    A class is represented by its smallest id. An id may stand for several texts, which are told apart by their hashes. Of
    rows that have both in common one stays. Rows without an id all stay.
    """
    told = docs.where("doc_id IS NOT NULL").withColumn(_ROW, F.xxhash64("doc_id", "text"))
    ids = told.select(_ROW, "doc_id").distinct()
    classes = keep(near_duplicates(told.select(F.col(_ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(_ROW), "component_id"))
    kept = classes.distinct().join(ids, _ROW).groupBy("component_id").agg(F.min(F.struct("doc_id", _ROW)).alias("first")).select(f"first.{_ROW}")
    chosen = told.join(kept, _ROW, "left_semi").dropDuplicates([_ROW]).select(*docs.columns)
    return chosen.union(docs.where("doc_id IS NULL"))
