"""One function for each table that the corpus operators make from a folder of input tables.

Every function takes a session and the folder. Texts are in `documents` (doc_id, text, lang, source), partly labelled in
`labels` (doc_id, quality, toxic).
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_reports.llm import (clusters, decontaminate, licences, near_duplicates, neighbours, pieces, quality, scoring, sharding, token_counts,
                               toxicity, warc)
from civic_reports.llm.storage import keep, new_folder
from civic_reports.tables import read_table

PIECES = "piece_bpe_32k.model"
RANKS = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD = 0.5
TOXIC_THRESHOLD = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept for measuring: one part of `parts`, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place and the similarity."""
    return decontaminate.benchmark_matches(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text."""
    return pieces.encode_documents(read_table(spark, base, "documents"), pieces.read_pieces(tokenizer_file(PIECES)))


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates of every document, and the one document of each class to keep."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of `embeddings`."""
    return neighbours.nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as its WARC record has it, read back from archives written to the shared folder.

    The URL of every hundredth page is also looked up in the capture index; `found` says whether that leads to the page.
    """
    pages = read_table(spark, base, "pages")
    archives = warc.write_archives(pages, new_folder(spark, "archives"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    asked = F.coalesce(F.col("page_id") % 100 == 0, F.lit(False))
    hits = warc.find_captures(archives, pages.where(asked).select(F.coalesce("url", F.lit("")).alias("url"))).where(asked).select("page_id", F.lit(True).alias("hit")).distinct()
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url").join(hits, "page_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", F.when(asked, F.coalesce("hit", F.lit(False))).alias("found"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a third of the labelled ones is held out from learning."""
    docs, labels, out = read_table(spark, base, "documents"), read_table(spark, base, "labels"), held_out(3, 1)
    scored = scoring.score_documents(docs, quality.train_quality(docs, labels.where(~out)))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labelled ones is held out from learning."""
    docs, labels, out = read_table(spark, base, "documents"), read_table(spark, base, "labels"), held_out(4, 2)
    scored = scoring.score_documents(docs, toxicity.train_toxicity(docs, labels.where(~out)))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= TOXIC_THRESHOLD).cast("int").alias("predicted"))


def token_totals(spark: SparkSession, base: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a rollup table kept up to date by batches of changes.

    Documents come in by two batches, the second of which is committed twice. A twentieth comes in with half its text and
    is revised, another is deleted and comes in again. The totals are those of the documents as they are.
    """
    docs, ranks, folder = read_table(spark, base, "documents"), token_counts.read_ranks(tokenizer_file(RANKS)), new_folder(spark, "token-counts")
    part = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("long").cast("string").cast("binary")), F.lit(20)), F.lit(0))
    half = F.expr("left(text, cast(length(text) / 2 as int))")
    counts, drafts = (keep(token_counts.count_tokens(d, ranks, RANKS.partition(".")[0])) for d in (docs, docs.where(part == 1).withColumn("text", half)))
    second = token_counts.inserted(counts.where(part >= 10))
    token_counts.commit(token_counts.inserted(counts.where((part < 10) & (part != 1)).union(drafts)), folder, "first")
    token_counts.commit(second, folder, "second")
    token_counts.commit(token_counts.revised(drafts, counts.where(part == 1)), folder, "revised")
    token_counts.commit(token_counts.deleted(counts.where(part == 2)), folder, "deleted")
    token_counts.commit(token_counts.inserted(counts.where(part == 2)), folder, "restored")
    token_counts.commit(second, folder, "second")
    return token_counts.totals(spark, folder)


def licence_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Licences that every document mentions."""
    return licences.scan_licences(read_table(spark, base, "documents"))


def without_toxic(docs: DataFrame, base: str) -> DataFrame:
    """The documents that aren't toxic, with all columns; all documents if the labels don't teach what is toxic."""
    model = toxicity.train_toxicity(docs, read_table(docs.sparkSession, base, "labels").where(~held_out(4, 2)))
    return scoring.documents_where(docs, model, lambda s: s < TOXIC_THRESHOLD) if model.learned else docs


def of_good_quality(docs: DataFrame, base: str) -> DataFrame:
    """The documents of good quality, with all columns; all documents if the labels don't teach what is good."""
    model = quality.train_quality(docs, read_table(docs.sparkSession, base, "labels").where(~held_out(3, 1)))
    return scoring.documents_where(docs, model, lambda s: s >= QUALITY_THRESHOLD) if model.learned else docs


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document in 24 shuffled shards of equally many rows, with its size and the checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, base, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every vector of `embeddings`, of eight, with distances in whole numbers."""
    return clusters.cluster_vectors(read_table(spark, base, "embeddings"), k=8, rounds=10, seed=3)
