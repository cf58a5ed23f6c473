"""Quality and toxicity models on texts whose labels follow a rule, measured on texts they haven't seen."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from civic_reports.llm.quality import train_quality
from civic_reports.llm.scoring import documents_where, score_documents
from civic_reports.llm.toxicity import train_toxicity

WORDS = ["river", "letter", "garden", "window", "market", "silver", "autumn", "bridge", "paper", "music"]
# made up for the test
INSULTS = ["grumbol", "snarfit"]


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(5)
    docs, labels = [], []
    for i in range(400):
        words = [draw.choice(WORDS) for _ in range(draw.randint(5, 60))]
        toxic, good = i % 4 == 0, i % 3 != 0
        if toxic:
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS) + draw.choice(["", "s", "ish"]))
        if not good:
            words = [w + "###" for w in words]
        docs.append((i, " ".join(words), "clash"))
        labels.append((i, int(good), int(toxic)))
    docs += [(900, None, None), (901, "", None), (None, "river " * 30000, None), (0, docs[0][1], "again")]
    return spark.createDataFrame(docs, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("train, label, threshold", [(train_quality, "quality", 0.5), (train_toxicity, "toxic", 0.3)])
def test_held_out_accuracy(labelled, train, label, threshold):
    docs, labels = labelled
    model = train(docs, labels.where("doc_id < 300"))
    scores = score_documents(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    truth = {r.doc_id: r[label] for r in labels.collect()}
    right = [(r.score >= threshold) == bool(truth[r.doc_id]) for r in scores if r.doc_id in range(300, 400)]
    assert sum(right) >= 0.95 * len(right)


def test_filter_keeps_columns_and_rows(labelled):
    docs, labels = labelled
    model = train_toxicity(docs, labels)
    assert documents_where(docs, model, lambda s: s >= 0).exceptAll(docs).count() == 0
    assert documents_where(docs, model, lambda s: s > 1).count() == 0


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
def test_without_examples(labelled, train):
    docs, labels = labelled
    scores = score_documents(docs, train(docs, labels.limit(0))).collect()
    assert {round(r.score, 6) for r in scores} == {0.5}
    assert score_documents(docs.limit(0), train(docs.limit(0), labels)).count() == 0


@pytest.mark.parametrize("label", [None, (0, 0), (1, 1)])
def test_pipeline_keeps_documents_that_labels_say_nothing_about(spark, scratch, label):
    """Without labels, or with labels of one class only, no document counts as toxic or bad."""
    draw = random.Random(6)
    docs = [(i, " ".join(draw.choice(WORDS) + str(draw.randrange(1000)) for _ in range(30)), "en", "made up") for i in range(40)]
    labels = [(i, *label) for i in range(40)] if label else []
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").collect()) == list(range(40))
