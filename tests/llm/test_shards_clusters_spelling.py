"""Shuffled shards, centroid clusters and spelling variants, against plain Python on small rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civic_reports.llm import clusters, sharding, spelling


@pytest.mark.parametrize("size", [0, 1, 2, 5, 64, 1000, 4097])
def test_permutation_is_one_and_runs_backwards(size):
    numbers = np.arange(size)
    order = sharding.Permutation(size, seed=7)
    places = order.place(numbers)
    assert sorted(places.tolist()) == numbers.tolist()
    assert order.number(places).tolist() == numbers.tolist()
    if size > 60:
        assert places.tolist() != sharding.Permutation(size, seed=8).place(numbers).tolist()
        assert abs(np.corrcoef(numbers, places)[0, 1]) < 0.2


def placed(rows):
    return sorted((str(r.doc_id), str(r.text), r.shard, r.slot) for r in rows.collect())


def test_shards_are_even_gapless_and_the_same_for_any_partitioning(spark):
    # a third of the rows repeat one row, some lack an id or a text, and a column has the name of a result
    rows = [(i, f"text {i}", "x") for i in range(200)] + [(5, "again", "x")] * 100 + [(None, None, None), (None, "a", None), (7, "other", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = sharding.shuffle_into_shards(docs.repartition(7), 24, seed=1)
    assert placed(got) == placed(sharding.shuffle_into_shards(docs.repartition(3, "text"), 24, seed=1))
    slots = {}
    for r in got.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(map(len, slots.values())) <= {len(rows) // 24, len(rows) // 24 + 1} and len(slots) == 24
    assert sharding.shuffle_into_shards(docs.limit(0), 24).count() == 0


def test_a_row_is_found_from_its_place_and_shards_are_written_in_order(spark, scratch):
    got = sharding.shuffle_into_shards(spark.range(1000).select(F.col("id").alias("doc_id")), 8, seed=3)
    order = sharding.Permutation(1000, 3)
    for r in got.limit(50).collect():
        assert sharding.row_number_at(order, 8, r.shard, r.slot) == r.doc_id
    out = os.path.join(scratch, "shards")
    sharding.write_shards(got, out, max_records=50)
    for shard in range(8):
        files = sorted(f for f in os.listdir(os.path.join(out, f"shard={shard}")) if f.endswith(".parquet"))
        slots = [r.slot for f in files for r in spark.read.parquet(os.path.join(out, f"shard={shard}", f)).collect()]
        assert slots == list(range(125))


def clusters_by_hand(vectors, k, rounds, seed):
    """Every vector against every centroid, with Python's own whole numbers."""
    whole = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in vectors.items()}
    centroids = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (apart(v, centroids[c]), c))
    for _ in range(rounds):
        own = {}
        for v in whole.values():
            own.setdefault(nearest(v), []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*own[c])] if c in own else old for c, old in enumerate(centroids)]
    found = {i: (nearest(v), apart(v, centroids[nearest(v)])) for i, v in whole.items()}
    total = Counter()
    for c, d in found.values():
        total[c] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (c, d, total[c], sum(total.values()), digest[c]) for i, (c, d) in found.items()}


@pytest.mark.parametrize("rounds", [0, 2, 10])
def test_clusters_match_plain_distances(spark, rounds):
    draw = np.random.default_rng(4)
    vectors = {i: draw.integers(-2, 3, 4).astype(np.float32) / 1024 * (1 + i % 3) for i in range(150)}  # many ties and repeated vectors
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [None] + [1.0] * 3), (904, [float("nan")] * 4), (905, [float("-inf")] * 4), (None, [1.0] * 4), (906, [1e30] * 4)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "vec_id long, embedding array<float>").withColumn("cluster", F.lit("clash"))
    got = clusters.cluster_vectors(frame, 6, rounds, seed=3, components=4)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == clusters_by_hand(vectors, 6, rounds, 3)


def test_clusters_of_few_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.25, -1.0])], "vec_id long, embedding array<float>")
    assert sorted((r.vec_id, r.distance, r.inertia) for r in clusters.cluster_vectors(frame, 8, components=2).collect()) == [(1, 0, 0), (2, 0, 0)]
    assert clusters.cluster_vectors(frame.limit(0), 8, components=2).count() == 0


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) > len(b):
        a, b = b, a
    return any(a[:i] == b[:i] and a[i + (len(a) == len(b)) :] == b[i + 1 :] for i in range(len(b)))


def spellings_by_hand(texts, min_length, min_count, ratio):
    """Every word against every other."""
    lower = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    n = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("min_length, letters, scanned", [(2, "ab", 1 << 17), (3, "abÉ", 50), (6, "aé", 1 << 17)])
def test_spellings_match_all_pairs(spark, monkeypatch, min_length, letters, scanned):
    monkeypatch.setattr(spelling, "SCANNED", scanned)
    monkeypatch.setattr(spelling, "QUERIES", 40)
    draw = random.Random(min_length)
    words = ["".join(draw.choices(letters, k=draw.randint(1, 9))) for _ in range(300)]
    counts = [2 ** draw.randint(0, 9) for _ in words]
    texts = [" ".join(itertools.chain(*([w] * (c // 4 + 1) for w, c in zip(words, counts)))) for _ in range(2)]
    texts += [None, "", "12 -- 7", "Zebra ZEBRA zebra É", "x" * 5000 + " " + "x" * 5001]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("word", F.lit("clash"))
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_spellings(docs, min_length, 1, 2).collect()}
    assert got == spellings_by_hand(texts, min_length, 1, 2)
    assert any(form and form != root for form, root, *_ in got.values())


def test_spellings_without_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b c")], "doc_id long, text string")
    assert spelling.group_spellings(docs).count() == 0 and spelling.group_spellings(docs.limit(0)).count() == 0


def test_only_a_to_z_are_lower_cased(spark):
    texts = ["ÉCOLE École école ÉcolE", "STRASSE Straße STRAßE", "\u212aELVIN İSTANBUL 🙂Zebra\x00ZEBRA", None, ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.word: r.n for r in spelling.count_words(docs, 5, 1).collect()} == {
        "École": 3, "école": 1, "strasse": 1, "straße": 2, "elvin": 1, "stanbul": 1, "zebra": 2}


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 10)
    text = "some words of differing lengths, incomprehensibilities too " * 3
    pieces = list(spelling.text_pieces(text))
    assert "".join(pieces) == text and len(pieces) > 3
    assert [w for p in pieces for w in re.findall("[a-z]+", p)] == re.findall("[a-z]+", text)
