"""Reading appeal exports: spreadsheet (XLSX first sheet) and CSV files, and landing them typed.

Exports arrive as many files.  CSV goes through Spark's CSV reader; XLSX workbooks are read as
whole binary files and decoded on the executors by a small values-only reader (``xlsx``), one
workbook per task, so parallelism is across files.  Files with different header layouts are
aligned by column name.  Source headers are Russian; they are renamed to the English column
names used everywhere else.
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civic_reports.functions.columns import parse_created
from civic_reports.operators.clean import conform

# Export headers and the column names used in this library.
HEADER_NAMES = {
    "№ в системе": "appeal_id",
    "№ во внешней системе": "external_id",
    "Система": "source_system",
    "Наименование события": "reason",
    "Наименование события КОД ОИВ": "topic_code",
    "Статус во внешней системе": "status",
    "Ответственный": "responsible",
    "Адрес объекта": "address",
    "Район": "subdistrict",
    "Округ": "district",
    "Тип объекта": "object_type",
    "Дата создания во внешней системе": "created_at",
}
# Header of the status column in the heating feed.
HEATING_STATUS_HEADER = "Статус"
# Heading cells of the heating-feed workbooks that the reports use: district, subdistrict, status.
HEATING_HEADER_NAMES = {"Округ": "district", "Район": "subdistrict", HEATING_STATUS_HEADER: "status",
                        "Наименование события": "reason", "Адрес объекта": "address",
                        "Дата создания во внешней системе": "created_at"}

APPEAL_TEXT_COLUMNS = ("appeal_id", "external_id", "source_system", "reason", "topic_code", "status", "responsible",
                       "address", "subdistrict", "district", "object_type")
ANALYSIS_COLUMNS = ("reason", "topic_code", "status", "responsible", "address", "subdistrict", "district",
                    "object_type", "created_at")
INGESTED_COLUMNS = ("export_file", "row_no", *APPEAL_TEXT_COLUMNS, "created_text", "created_at", "day", "exported_at")
HEATING_COLUMNS = ("export_file", "row_no", "ticket_no", "created_at", "reason", "address", "subdistrict", "district",
                   "status")
HEATING_BANNER_ROWS = 7
# Rows of a workbook that a task hands on at a time.
WORKBOOK_BATCH = 10_000

SUPPORTED_SUFFIXES = (".xlsx", ".csv")


class UnsupportedFormatError(ValueError):
    """Raised for export files that are neither XLSX nor CSV."""


def rename_headers(df: DataFrame, extra: dict | None = None) -> DataFrame:
    """Rename known Russian headers to library names; other columns keep their names."""
    mapping = {**HEADER_NAMES, **(extra or {})}
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def check_format(path: str) -> str:
    suffix = os.path.splitext(path)[1].lower()
    if suffix not in SUPPORTED_SUFFIXES:
        raise UnsupportedFormatError(f"unsupported export format {suffix or '(none)'}: {path}")
    return suffix


def _file_name():
    """The name of the file being read; Spark gives it with blanks and signs as in an address."""
    return F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B"))


def read_csv_exports(spark: SparkSession, paths: list[str], sep: str = ",") -> DataFrame:
    """Read CSV exports with one header layout: all columns as text plus ``export_file`` and ``row_no``.

    ``row_no`` is the sheet-style row number (the header is row 1).  Row numbers follow the order
    of lines within a file; Spark reads each CSV file whole when it is not splittable-compressed,
    and for plain text the numbering uses the file offset order of the splits.
    """
    df = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
          .option("multiLine", True).option("encoding", "UTF-8").csv(paths))
    return rename_headers(df.select("*", _file_name().alias("export_file")))


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Sheet row numbers within each file (the header is row 1), in reading order.

    CSV exports are read with ``multiLine``, so a file is never split and its rows are
    contiguous within one partition, where ``monotonically_increasing_id`` counts up by one.  The
    first id of each file (a small per-file aggregate) turns ids into row numbers without
    sorting any file.
    """
    ided = df.withColumn("_id", F.monotonically_increasing_id())
    first = ided.groupBy("export_file").agg(F.min("_id").alias("_first"))
    numbered = ided.join(first, "export_file")
    return numbered.withColumn("row_no", (F.col("_id") - F.col("_first") + 2).cast("long")).drop("_id", "_first")


def read_xlsx_exports(spark: SparkSession, paths: list[str], skip_rows: int = 0,
                      headers: dict[str, str] | None = None) -> DataFrame:
    """Read the first sheet of XLSX workbooks into text rows with ``export_file`` and ``row_no``.

    Workbooks are decoded on the executors, one file per task, straight into rows of a fixed
    schema: every known header becomes its library column (null where a file lacks it), so files
    with different layouts line up without a shuffle.  ``skip_rows`` banner rows sit above the
    header row.  Creation times kept as date cells come out as the text that other exports have.
    """
    from civic_reports.sources.xlsx import workbook_rows

    mapping = dict(HEADER_NAMES if headers is None else headers)
    columns = list(dict.fromkeys(mapping.values()))
    files = spark.read.format("binaryFile").load(paths)

    def decode(batches):
        import pyarrow as pa
        target = pa.schema([("export_file", pa.string()), ("row_no", pa.int64()), *((c, pa.string()) for c in columns)])
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                name = path.as_py().rsplit("/", 1)[-1]
                rows = workbook_rows(content.as_py(), mapping, header_row=skip_rows + 1)
                while block := list(itertools.islice(rows, WORKBOOK_BATCH)):
                    texts = [pa.array([values.get(c) for _, values in block], pa.string()) for c in columns]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(block), pa.string()), pa.array([n for n, _ in block], pa.int64()), *texts], schema=target)

    schema = ", ".join(["export_file string", "row_no long"] + [f"`{c}` string" for c in columns])
    return files.select("path", "content").mapInArrow(decode, schema)


#: Headings of workbooks that list only when the rows of an export were created.
CREATION_TIME_HEADERS = {"Строка выгрузки": "source_row", "№ в системе": "appeal_id",
                         "Дата создания во внешней системе": "created_at"}


def ingest_creation_times(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Creation times from workbooks that keep them as date cells, one row per listed export row.

    ``created_at`` is exact to the second.  Text in place of a date is read like other export times; text that is
    only a number of days is no time and gives null, as an empty cell does.
    """
    rows = read_xlsx_exports(spark, paths, headers=CREATION_TIME_HEADERS)
    created = parse_created("created_at")
    return rows.select("export_file", F.col("source_row").cast("long").alias("row_no"), "appeal_id",
                       created.alias("created_at"), F.to_date(created).alias("day"))


def read_exports(spark: SparkSession, paths: list[str], sep: str = ",", skip_rows: int = 0) -> DataFrame:
    """Read XLSX and CSV exports into one text table, rejecting other formats; columns aligned by name."""
    by_kind: dict[str, list[str]] = {}
    for p in paths:
        by_kind.setdefault(check_format(p), []).append(p)
    parts = []
    if ".csv" in by_kind:
        parts.append(with_row_numbers(read_csv_exports(spark, by_kind[".csv"], sep)))
    if ".xlsx" in by_kind:
        parts.append(read_xlsx_exports(spark, by_kind[".xlsx"], skip_rows))
    return union_feeds(*parts)


def export_paths(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the XLSX and CSV exports in ``folder`` (file names only are listed, not contents)."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.{xlsx,csv,XLSX,CSV}")
               .load(folder).select("path"))
    return sorted(r["path"] for r in listing.toLocalIterator())


def read_export_folder(spark: SparkSession, folder: str, sep: str = ",", project: bool = True) -> DataFrame:
    """Stack every export of a folder, aligned by header name, duplicates kept; optionally only the
    analysis columns."""
    return merge_exports(read_exports(spark, export_paths(spark, folder), sep), project)


def ingest_appeal_exports(raw: DataFrame) -> DataFrame:
    """Typed appeal rows with their file position; text passes through unchanged.

    Fails before any work when address, subdistrict or district is missing.  ``created_text``
    keeps the raw time text; ``created_at`` and ``day`` are null when it cannot be read.
    """
    df = conform(raw)
    for c in APPEAL_TEXT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    if "exported_at" not in df.columns:
        df = df.withColumn("exported_at", F.lit(None).cast("timestamp"))
    created = F.col("created_at").cast("string")
    df = (df.withColumn("created_text", created).withColumn("created_at", parse_created(created))
          .withColumn("day", F.to_date("created_at")))
    return df.select(F.col("export_file").cast("string"), F.col("row_no").cast("long"),
                     *[F.col(c).cast("string") for c in APPEAL_TEXT_COLUMNS], "created_text", "created_at", "day",
                     F.col("exported_at").cast("timestamp"))


def ingest_heating_exports(raw: DataFrame | None, spark: SparkSession | None = None,
                           banner_rows: int = HEATING_BANNER_ROWS) -> DataFrame:
    """Typed heating-feed rows: the banner rows at the top of every workbook are dropped.

    A missing feed (``raw`` is None, e.g. in summer) gives an empty typed table.
    """
    schema = T.StructType([T.StructField("export_file", T.StringType()), T.StructField("row_no", T.LongType()),
                           T.StructField("ticket_no", T.StringType()), T.StructField("created_at", T.TimestampType()),
                           T.StructField("reason", T.StringType()), T.StructField("address", T.StringType()),
                           T.StructField("subdistrict", T.StringType()), T.StructField("district", T.StringType()),
                           T.StructField("status", T.StringType())])
    if raw is None:
        if spark is None:
            raise ValueError("a session is needed to build an empty heating feed")
        return spark.createDataFrame([], schema)
    df = raw.withColumnsRenamed({HEATING_STATUS_HEADER: "status"}) if HEATING_STATUS_HEADER in raw.columns else raw
    for c in ("ticket_no", "created_at", "reason", "address", "subdistrict", "district", "status"):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.where(F.col("row_no") > banner_rows)
    return df.select(F.col("export_file").cast("string"), F.col("row_no").cast("long"),
                     F.col("ticket_no").cast("string"), parse_created(F.col("created_at").cast("string"))
                     .alias("created_at"), *[F.col(c).cast("string") for c in ("reason", "address", "subdistrict",
                                                                              "district", "status")])


def read_heating_workbooks(spark: SparkSession, paths: list[str], banner_rows: int = HEATING_BANNER_ROWS) -> DataFrame:
    """Read heating-feed workbooks: the active first sheet, ``banner_rows`` banner rows, then the header.

    Merged banner cells are not filled.  No files means an empty typed feed (summer).
    """
    if not paths:
        return ingest_heating_exports(None, spark)
    for p in paths:
        check_format(p)
    raw = read_xlsx_exports(spark, paths, skip_rows=banner_rows, headers=HEATING_HEADER_NAMES)
    return ingest_heating_exports(raw, banner_rows=banner_rows)


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Union all rows, aligned by column name; a column a frame lacks is null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def merge_exports(raw: DataFrame, project: bool = True) -> DataFrame:
    """Stack export rows (already aligned by name), keeping duplicates; optionally only the analysis columns."""
    df = raw
    for c in ANALYSIS_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    if not project:
        return df
    return df.select(F.col("export_file").cast("string"), F.col("row_no").cast("long"),
                     *[F.col(c).cast("string") for c in ANALYSIS_COLUMNS])
