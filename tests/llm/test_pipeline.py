"""The corpus pipeline on made-up documents of which every stage has some to leave out."""

from __future__ import annotations

import os
import random

import corpus_pipeline

WORDS = [a + b for a in ("riv", "gard", "mark", "silv", "pap", "lett") for b in ("er", "en", "et", "or", "ing")]
# made up for the test
INSULTS = ["grumbol", "snarfit"]


def said(draw: random.Random, n: int) -> list[str]:
    return [draw.choice(WORDS) for _ in range(n)]


def test_every_stage_leaves_out_its_documents(spark, scratch):
    draw = random.Random(8)
    docs, labels = {}, []
    for i in range(600):
        words, toxic, good = said(draw, draw.randint(20, 60)), i % 4 == 0, i % 3 != 0
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(INSULTS)
        docs[i] = " ".join(words if good else [w + "###" for w in words])
        labels.append((i, int(good), int(toxic)))
    clean = {i for i in docs if i % 4 and i % 3}
    item = said(draw, 30)
    original = said(draw, 80)
    edited = original[:40] + ["another"] + original[41:]
    docs |= {
        1000: " ".join([*said(draw, 20), INSULTS[0], *said(draw, 5), INSULTS[1]]),
        1001: " ".join(w + "###" for w in said(draw, 40)),
        1002: " ".join(original), 1003: " ".join(original), 1004: " ".join(edited),
        1005: " ".join([*said(draw, 50), *item, *said(draw, 50)]),
    }
    goes = {"toxicity": {1000}, "quality": {1001}, "near-duplicates": {1003, 1004}, "decontamination": {1005}}
    rows = [(i, text, "en", "made up") for i, text in docs.items()]
    write = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    write(rows, "doc_id long, text string, lang string, source string", "documents")
    write(labels, "doc_id long, quality int, toxic int", "labels")
    write([(1, " ".join(item))], "item_id long, text string", "benchmark")

    left = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    planted = set(range(1000, 1006))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        folder = os.path.join(scratch, name)
        stage(spark, left, scratch).write.parquet(folder)
        left = spark.read.parquet(folder)
        planted -= goes[name]
        ids = {r.doc_id for r in left.select("doc_id").collect()}
        assert ids & set(range(1000, 1006)) == planted, name
        assert len(clean & ids) >= 0.97 * len(clean), name
    encoded = corpus_pipeline.run(spark, scratch)
    assert sorted(r.doc_id for r in encoded.select("doc_id").collect()) == sorted(ids)
