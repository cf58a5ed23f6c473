"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Totals are never recounted. A batch of changes adds what came in and takes off what went or what was counted before;
it is summed by group and written as one partition of the rollup table. Committing a batch again replaces its
partition, so a job that is repeated after a failure changes nothing.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ("source", "lang", "tokenizer")
#: How the byte-pair vocabularies part a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space in such long runs overflows the stack of the pattern search.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks of a `.tiktoken` file, read on the driver."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_number(encoding, text: str) -> int:
    """The number of tokens of a text.

    `SPLIT` takes a run of white space as one part, but leaves its last character to the word behind it. Long runs are cut
    out by this rule before the pattern search.
    """
    tokens = low = 0
    for run in LONG_BLANKS.finditer(text):
        high = run.end() if run.end() == len(text) else run.end() - 1
        tokens += len(encoding.encode_ordinary(text[low : run.start()])) + len(encoding._encode_single_piece(text[run.start() : high]))
        low = high
    return tokens + len(encoding.encode_ordinary(text[low:]))


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], tokenizer: str) -> DataFrame:
    """`doc_id`, `source`, `lang`, `tokenizer` (the version's name, as given) and `tokens` of every document.

    Null and empty texts have no tokens; they still count as documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding(tokenizer, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            sizes = [token_number(encoding, text.as_py() or "") for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes, pa.int64())], names=["doc_id", "source", "lang", "tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), F.col("text").cast("string"))
    counted = texts.mapInArrow(count, "doc_id long, source string, lang string, tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "tokens")


def inserted(counts: DataFrame) -> DataFrame:
    """Changes for documents that came in."""
    return counts.select(*GROUP, F.lit(1).cast("long").alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes for documents that went; `counts` is what they were counted with."""
    return counts.select(*GROUP, F.lit(-1).cast("long").alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents whose text, group or tokenizer changed."""
    return deleted(before).union(inserted(after))


def commit(changes: DataFrame, folder: str, batch: str) -> None:
    """Add a batch of changes to the rollup table in `folder`, in place of an earlier commit of the same batch."""
    summed = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    # one row without effect, so that an empty batch also replaces what was committed before
    nothing = changes.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(c) for c in GROUP], F.lit(0).cast("long").alias("documents"), F.lit(0).cast("long").alias("tokens"))
    (summed.union(nothing).withColumn("batch", F.lit(batch)).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(folder))


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of every group that still has documents or tokens, over all committed batches."""
    return (spark.read.parquet(folder).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 OR tokens <> 0"))
