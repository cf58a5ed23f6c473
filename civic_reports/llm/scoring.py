"""What the text classifiers share: a bounded sample of labelled texts, and applying a scorer to every text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_reports.llm.words import text_blocks

#: Scores of consecutive texts, given their bytes and bounds.
Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """Texts with their labels (`doc_id`, `text`, `label` 0 or 1): for each class those of the `rows_per_class` smallest id hashes.

    Only ids are ranked and broadcast, at most twice `rows_per_class` of them, so only the chosen texts are shuffled. Rows
    with another label or without an id are no examples. Of rows that repeat an id, the smallest text is the example, so
    the sample is never larger than the number of ids.
    """
    ids = labels.select(F.col("doc_id").cast("long").alias("_id"), F.col(label).cast("int").alias("label")).where("_id IS NOT NULL")
    chosen = None
    for value in (0, 1):
        part = (ids.where(F.col("label") == value).groupBy("_id").agg(F.first("label").alias("label"))
                .orderBy(F.xxhash64("_id"), "_id").limit(rows_per_class))
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.col("text").cast("string").alias("text"))
    return (texts.join(F.broadcast(chosen), "_id").groupBy(F.col("_id").alias("doc_id"), "label").agg(F.min("text").alias("text"))
            .select("doc_id", "text", "label"))


def in_order(sample: pa.Table, *columns: str) -> Iterator[tuple]:
    """The rows of a collected sample by id, so that learning doesn't depend on the order of tasks. Lists are not copied."""
    ids, parts = sample["doc_id"].to_numpy(), [sample[c] for c in columns]
    for i in np.argsort(ids, kind="stable").tolist():
        yield tuple(np.asarray(p[i].values) if isinstance(p[i], pa.ListScalar) else p[i].as_py() for p in parts)


def class_balance(labels: DataFrame, label: str) -> float:
    """Log odds of label 1 among the labelled rows, each class counted once more than it occurs."""
    value = F.col(label).cast("int")
    ones, zeros = labels.agg(F.count_if(value == 1), F.count_if(value == 0)).first()
    return float(np.log((ones + 1) / (zeros + 1)))


def apply_scorer(column: pa.Array, score: Scorer) -> np.ndarray:
    """The scores of a column of texts; a null text is scored as an empty one."""
    parts = [score(data, offsets) for _, _, data, offsets in text_blocks(column)]
    return np.concatenate(parts) if parts else np.zeros(0)


def score_documents(docs: DataFrame, score: Scorer) -> DataFrame:
    """`doc_id` and `score` of every row, repeated ids included; a null text is scored as an empty one."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(apply_scorer(batch.column(1), score), pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, "doc_id long, score double")


def documents_where(docs: DataFrame, score: Scorer, passes: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The rows of `docs`, with all columns, whose score passes; a null text is scored as an empty one and stays null."""
    at = docs.columns.index("text")

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(apply_scorer(batch.column(at), score)), pa.bool_()))

    return docs.mapInArrow(chosen, docs.schema)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
