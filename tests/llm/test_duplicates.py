"""Near-duplicate classes and benchmark matches against brute force over small texts."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from civic_reports.llm.components import connected_components
from civic_reports.llm.decontaminate import benchmark_matches, without_benchmark
from civic_reports.llm.near_duplicates import BAND_ROWS, BANDS, _likely_in_tiles, near_duplicates, one_of_each_class


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    lowest = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and lowest[a] < lowest[b]:
                    lowest[b] = lowest[a]
                    changed = True
    return {i: (len(sets[i]), lowest[i]) for i in texts}


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return " ".join(words)


def test_classes_match_brute_force(spark):
    draw = random.Random(3)
    texts = {}
    for group in range(6):
        base = [f"g{group}x{draw.randrange(10**6)}" for _ in range(draw.choice([8, 40, 120]))]
        for copy in range(12):
            texts[len(texts)] = edited(draw, base, copy % 5)
    for text in (None, "", " \n\t ", "one", "One", "one two three", "a b c d e", "a b c d e", "x " * 20000):
        texts[len(texts)] = text
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == brute_force(texts)
    kept = one_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in got.values()})


def test_large_group_of_loose_copies(spark):
    """Copies that are alike in a chain, all in the same buckets, where the leader is linked to few."""
    words = [f"w{i}" for i in range(400)]
    texts = {i: " ".join(words[i * 4 : i * 4 + 160]) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()} == brute_force(texts)


def test_pair_whose_codes_agree_by_chance_in_an_earlier_band():
    """The short codes of band 0 agree, but only bands 3 and 5 are shared buckets: the pair counts in band 3, and there only."""
    codes = np.zeros(BANDS * BAND_ROWS, np.uint8).tobytes()
    sides = [{"id": i, "component": i, "tied": False, "codes": codes, "bands": [b if b in (3, 5) else 100 * i + b for b in range(BANDS)]} for i in (1, 2)]
    item = pa.struct([("id", pa.int64()), ("component", pa.int64()), ("tied", pa.bool_()), ("codes", pa.binary()), ("bands", pa.list_(pa.int64()))])
    bands = list(range(BANDS))
    tiles = pa.RecordBatch.from_arrays([pa.array(bands), pa.array([0] * BANDS), pa.array([0] * BANDS), pa.array(bands),
                                        *(pa.array([[side]] * BANDS, pa.list_(item)) for side in sides)], names=["bucket", "i", "j", "band", "left", "right"])
    rows = [r for batch in _likely_in_tiles(iter([tiles])) for r in batch.to_pylist()]
    assert [(r["bucket"], r["id"]) for r in rows] == [(3, 1), (3, 2)]


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, None, True)] * 2 + [(7, 7, True)] * 2 + [(3, 3, True)], key=str)
    assert one_of_each_class(docs).count() == 4
    assert near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_each_by_itself(spark):
    rows = [(2, "a b c d e f", "x"), (1, "a b c d e f", "y"), (2, "quite another text than that one", "z"), (2, "", None), (2, "", "again")]
    kept = one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "a b c d e f"), (2, ""), (2, "quite another text than that one")]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(9, 9), (None, 3)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 260)]}


def test_benchmark_items_are_found(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    items = {i: [word() for _ in range(draw.randint(12, 90))] for i in range(20)}
    docs, planted = [], set()
    for i in range(60):
        words = [word() for _ in range(draw.randint(0, 300))]
        if i % 3 == 0:
            item = draw.randrange(20)
            copy = list(items[item])
            if i % 2 and len(copy) > 50:
                copy[draw.randrange(len(copy))] = "changed"
            words[len(words) // 2 : len(words) // 2] = copy
            planted.add((i, item))
        docs.append((i, ", ".join(words).upper() if i % 4 == 0 else " ".join(words), 1))
    docs += [(100, None, 1), (101, "", 1), (None, "x", 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(50, None), (51, ""), (52, "x")], "item_id long, text string")
    assert [(r.doc_id, r.first_word, r.n_words) for r in benchmark_matches(docs, benchmark).where("item_id = 52").collect()] == [(None, 0, 1)]
    found = benchmark_matches(docs, benchmark, least_words=5).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert all(r.similarity >= 0.75 and r.n_words == len(items[r.item_id]) for r in found)
    left = without_benchmark(docs, benchmark)
    assert left.columns == docs.columns and left.count() == docs.count() - len({d for d, _ in planted})
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0
    assert benchmark_matches(docs.where(F.lit(False)), benchmark).count() == 0


def test_benchmark_matches_equal_a_search_of_all_windows(spark):
    """Few different words, so that items of one to eight words turn up everywhere, whole and in part."""
    draw = random.Random(12)
    text = lambda n: [draw.choice("abc") for _ in range(n)]
    items, docs = [text(draw.randint(1, 8)) for _ in range(40)], [text(draw.randint(0, 40)) for _ in range(40)]

    def likeness(item, window):
        bags = [Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4)) for words in (item, window)]
        return (bags[0] & bags[1]).total() / max((bags[0] | bags[1]).total(), 1)

    expected = {}
    for (i, item), (d, doc) in itertools.product(enumerate(items), enumerate(docs)):
        if len(item) < 5:
            alike = float(any(doc[k : k + len(item)] == item for k in range(len(doc) - len(item) + 1)))
        else:
            alike = max((likeness(item, doc[k : k + len(item)]) for k in range(len(doc) - 4)), default=0)
        if alike >= 0.75:
            expected[d, i] = round(alike, 9)
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{name} long, text string")
    found = benchmark_matches(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert len({i for _, i in expected}) > 20
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == expected
    assert all(docs[r.doc_id][r.first_word : r.first_word + r.n_words] == items[r.item_id] for r in found if r.similarity == 1 and r.n_words < 9 - 4)


def test_edited_benchmark_items_are_all_found(spark):
    """Copies with one to five changed words, in the middle or anywhere, as far as they are similar enough."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    items, docs, expected = [], [], {}
    for i in range(400):
        item = [word() for _ in range(draw.choice([15, 41, 45, 60, 100, 400]))]
        copy = list(item)
        for k in range(draw.randint(1, 5)):
            copy[len(copy) // 2 + k if i % 2 else draw.randrange(len(copy))] = word()
        a, b = shingle_set(" ".join(item)), shingle_set(" ".join(copy))
        if 100 * len(a & b) >= 75 * len(a | b):
            expected[i, i] = round(len(a & b) / len(a | b), 9)
        items.append((i, " ".join(item)))
        docs.append((i, " ".join([word() for _ in range(20)] + copy + [word() for _ in range(20)])))
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert len(expected) > 150
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found.collect()} == expected
