"""From raw documents to token ids: the stages that make a training corpus, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civic_reports.llm import jobs
from civic_reports.llm.decontaminate import without_benchmark
from civic_reports.llm.near_duplicates import one_of_each_class
from civic_reports.llm.pieces import encode_documents, read_pieces
from civic_reports.llm.storage import new_folder
from civic_reports.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents."""
    return jobs.without_toxic(docs, sf_dir)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of low quality."""
    return jobs.of_good_quality(docs, sf_dir)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return one_of_each_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain an item of the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return encode_documents(docs, read_pieces(jobs.tokenizer_file(jobs.PIECES)))


STAGES = [
    ("toxicity", toxicity),
    ("quality", quality),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; what each of them keeps is written to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        folder = new_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, sf_dir)
