"""Per-shift district counts, in batch and as a Structured Streaming job.

Shifts are half-open: the day shift runs 08:00-17:00 of a date, the night shift 17:00 to 08:00
of the next date.  The stream drops late rows one by one, by the same rule as the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civic_reports import rules
from civic_reports.session import keep
from civic_reports.functions.columns import shift_start
from civic_reports.operators.clean import clean_appeals
from civic_reports.operators.grid import zero_fill

LATENESS_DAYS = 30


def shift_counts(clean_half_day: DataFrame, district_dim: DataFrame) -> DataFrame:
    """Rows per district in every shift from the first to the last shift holding a row (empty ones
    included), with the same district's count in the preceding shift as ``prev``.

    Districts are those of district_dim plus any other district text seen.
    """
    rows = clean_half_day.where(F.col("created_at").isNotNull()).withColumn("shift_start", shift_start("created_at"))
    # The count table (shifts x districts) is small; keeping it lets the bounds, the grid and the
    # counts share one pass over the facts.
    counts = keep(rows.groupBy("shift_start", "district").agg(F.count(F.lit(1)).alias("n")))
    bounds = counts.agg(F.struct(F.min("shift_start").alias("lo"), F.max("shift_start").alias("hi"))).scalar()
    first, last = bounds["lo"], bounds["hi"]
    day_start, night_start = rules.DAY_SHIFT_START_HOUR, rules.NIGHT_SHIFT_START_HOUR
    districts = district_dim.select("district").unionByName(counts.select("district")).distinct()
    per_day = districts.select("district", F.explode(F.sequence(F.to_date(first), F.to_date(last))).alias("_d"))
    grid = per_day.select("district", F.explode(F.array(
        F.make_timestamp_ntz(F.year("_d"), F.month("_d"), F.dayofmonth("_d"), F.lit(day_start), F.lit(0), F.lit(0)),
        F.make_timestamp_ntz(F.year("_d"), F.month("_d"), F.dayofmonth("_d"), F.lit(night_start), F.lit(0),
                             F.lit(0)))).alias("shift_start"))
    grid = grid.withColumn("shift_start", F.col("shift_start").cast("timestamp"))
    grid = grid.where((F.col("shift_start") >= first) & (F.col("shift_start") <= last))
    filled = zero_fill(grid, counts, ["shift_start", "district"], ["n"])
    prev = F.lag("n").over(Window.partitionBy("district").orderBy("shift_start"))
    return filled.select("shift_start", "district", "n", prev.cast("long").alias("prev"))


def export_marks(rows: DataFrame) -> DataFrame:
    """The greatest creation time of every export: ``exported_at, top``, one row per export time."""
    return rows.groupBy(F.col("exported_at").cast("timestamp").alias("exported_at")).agg(F.max("created_at").alias("top"))


def not_too_late(clean_half_day: DataFrame, lateness_days: int = LATENESS_DAYS,
                 earlier: DataFrame | None = None) -> DataFrame:
    """Rows that the stream counts: a row is too late when its created_at is more than
    ``lateness_days`` before the greatest created_at among rows with an earlier exported_at.

    The running maximum is taken over the table of export times, never over rows.  ``earlier`` has
    the :func:`export_marks` of rows that came before these.
    """
    rows = clean_half_day.where(F.col("created_at").isNotNull())
    marks = export_marks(rows)
    if earlier is not None:
        marks = marks.unionByName(earlier.select("exported_at", "top")).groupBy("exported_at").agg(F.max("top").alias("top"))
    before = F.max("top").over(Window.orderBy("exported_at").rowsBetween(Window.unboundedPreceding, -1))
    marks = marks.where("exported_at IS NOT NULL").select(F.col("exported_at").alias("_exported"), before.alias("_high"))
    joined = rows.join(marks, F.col("exported_at").cast("timestamp") == F.col("_exported"), "left")
    late = F.col("created_at") < F.col("_high") - F.make_interval(days=F.lit(lateness_days))
    return joined.where(~F.coalesce(late, F.lit(False))).drop("_exported", "_high")


def shift_counts_on_time(clean_half_day: DataFrame, lateness_days: int = LATENESS_DAYS,
                         earlier: DataFrame | None = None) -> DataFrame:
    """Batch equivalent of the stream: per shift and district, counts of the rows that are not too late."""
    rows = not_too_late(clean_half_day, lateness_days, earlier).withColumn("shift_start", shift_start("created_at"))
    return rows.groupBy("shift_start", "district").agg(F.count(F.lit(1)).alias("n"))


# Streaming ------------------------------------------------------------------------------------

def appeal_file_schema() -> T.StructType:
    text = ["appeal_id", "external_id", "source_system", "reason", "topic_code", "status", "responsible", "address",
            "subdistrict", "district", "object_type", "created_at", "export_file"]
    fields = [T.StructField(c, T.StringType()) for c in text]
    fields += [T.StructField("row_no", T.LongType()), T.StructField("exported_at", T.TimestampType())]
    return T.StructType(fields)


def count_batch(batch: DataFrame, batch_id: int, registry: DataFrame | None, sink_dir: str,
                lateness_days: int = LATENESS_DAYS) -> None:
    """Write what one micro-batch adds to the counts, and its export marks, to folders of its own.

    Only the marks of earlier batches are read, so counting a batch again after a failure gives the
    same result in the same place.
    """
    spark = batch.sparkSession
    clean = clean_appeals(batch, registry, rules.HALF_DAY, extra_columns=("exported_at",)).where(F.col("created_at").isNotNull())
    earlier = None
    if batch_id > 0:
        earlier = (spark.read.schema("exported_at timestamp, top timestamp, batch_id long").parquet(f"{sink_dir}/marks")
                   .where(F.col("batch_id") < batch_id))
    shift_counts_on_time(clean, lateness_days, earlier).write.mode("overwrite").parquet(f"{sink_dir}/counts/batch_id={batch_id}")
    export_marks(clean).write.mode("overwrite").parquet(f"{sink_dir}/marks/batch_id={batch_id}")


def stream_shift_counts(spark: SparkSession, source_dir: str, registry: DataFrame | None, sink_dir: str,
                        checkpoint: str, lateness_days: int = LATENESS_DAYS, files_per_batch: int = 1,
                        run_once: bool = True):
    """Count shift rows as export files land in ``source_dir``; keep the counts current in ``sink_dir``.

    Exports must arrive in the order of their export times.  Each micro-batch adds its own part (see
    :func:`count_batch`), and :func:`read_shift_counts` sums the parts.  The checkpoint records which
    files were processed, so a restart neither loses nor recounts files.
    """
    stream = (spark.readStream.schema(appeal_file_schema()).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: count_batch(batch, batch_id, registry, sink_dir, lateness_days))
    writer = writer.trigger(availableNow=True) if run_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_shift_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The present counts of :func:`stream_shift_counts`, per shift and district."""
    parts = spark.read.schema("shift_start timestamp, district string, n long, batch_id long").parquet(f"{sink_dir}/counts")
    return parts.groupBy("shift_start", "district").agg(F.sum("n").alias("n"))
