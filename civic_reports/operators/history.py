"""What repeated exports tell about the course of appeals: spans of equal status, and the daily backlog.

An appeal recurs in later exports.  Its rows are ordered by export time, then file name, then row number.
Everything is derived from the rows of all exports at once, so it doesn't matter in which order they were
loaded, and a late export takes its place between earlier and later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.functions.columns import shift_start
from civic_reports.operators.grid import expand, zero_fill
from civic_reports.session import keep

EXPORT_ORDER = ("exported_at", "export_file", "row_no")


def appeal_status_history(appeals: DataFrame) -> DataFrame:
    """One row per appeal and span of rows with the same status, null being a status of its own.

    ``seq`` numbers an appeal's spans from 1; a span is valid from the export time of its first row until
    the next span begins.  A status that returns later starts a new span.  ``n_rows`` counts repeats.

    The rows are shuffled once, by appeal: numbering the spans, counting their rows and looking ahead to
    the next one all work on the same partitions.
    """
    rows = Window.partitionBy("appeal_id").orderBy(*EXPORT_ORDER, "status")
    same = F.lag(F.struct("status")).over(rows).eqNullSafe(F.struct("status"))
    numbered = (appeals.select("appeal_id", "status", *EXPORT_ORDER).withColumn("_new", F.when(same, 0).otherwise(1))
                .withColumn("seq", F.sum("_new").over(rows.rowsBetween(Window.unboundedPreceding, 0))))
    spans = numbered.groupBy("appeal_id", "seq").agg(
        F.first("status").alias("status"), F.min("exported_at").cast("timestamp").alias("valid_from"), F.count(F.lit(1)).alias("n_rows"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("appeal_id").orderBy("seq"))
    return spans.select("appeal_id", "seq", "status", "valid_from", valid_to.alias("valid_to"), "n_rows")


def backlog_changes(clean: DataFrame) -> DataFrame:
    """Appeals that became open (``entered_n``) and ceased to be open (``left_n``) per day and district.

    ``clean`` has ``exported_at``.  An appeal's last row of a day says whether, and in which district, it is
    open at the day's end; it changes something only where that differs from the appeal's earlier days.
    Every day and district with a row is there, also without a change.
    """
    rows = Window.partitionBy("appeal_id").orderBy(*EXPORT_ORDER, "status", "district")
    held = F.struct(F.when(F.col("status") == rules.STATUS_OPEN, F.col("district")).alias("district"))
    seen = clean.select("appeal_id", "status", "district", *EXPORT_ORDER, F.to_date("exported_at").alias("day"))
    seen = seen.withColumn("_held", held).withColumn(
        "_last", F.coalesce(F.lead("day").over(rows) != F.col("day"), F.lit(True)))
    before = F.last(F.when(F.col("_last"), F.col("_held")), ignorenulls=True).over(
        rows.rowsBetween(Window.unboundedPreceding, -1))
    seen = seen.withColumn("_now", F.col("_held.district")).withColumn("_before", before["district"])
    moved = F.col("_last") & ~F.col("_now").eqNullSafe(F.col("_before"))
    event = lambda district, entered, left: F.struct(
        district.alias("district"), F.lit(entered).alias("entered_n"), F.lit(left).alias("left_n"))
    events = seen.select("day", F.inline(F.array(
        event(F.col("district"), 0, 0), event(F.when(moved, F.col("_now")), 1, 0), event(F.when(moved, F.col("_before")), 0, 1))))
    return events.where(F.col("district").isNotNull()).groupBy("day", "district").agg(
        F.sum("entered_n").alias("entered_n"), F.sum("left_n").alias("left_n"))


def open_backlog_daily(clean: DataFrame, district_dim: DataFrame) -> DataFrame:
    """Open appeals per district at the end of every day, as known from the exports taken by then.

    There is a row for every date from the first to the last export and every listed or seen district.
    The backlog is the running sum of the changes, so its cost follows the number of rows and not the number
    of appeals times the number of days.
    """
    changes = keep(backlog_changes(clean))
    districts = district_dim.select("district").union(changes.select("district")).distinct()
    days = changes.agg(F.sequence(F.min("day"), F.max("day"))).scalar()
    daily = zero_fill(expand(districts, days, "day"), changes, ["day", "district"], ["entered_n", "left_n"])
    so_far = Window.partitionBy("district").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", "district", F.sum(F.col("entered_n") - F.col("left_n")).over(so_far).alias("open_n"),
                        "entered_n", "left_n")


def shift_restatements(clean_half_day: DataFrame, hours_after_shift: int = 1) -> DataFrame:
    """Appeals of every shift and district that its report knew, and those exported only later.

    The report is made ``hours_after_shift`` hours after the shift's end.  An appeal counts once, from its first
    export.  ``complete_at`` is when the last appeal of the shift was first exported.
    """
    rows = clean_half_day.where(F.col("created_at").isNotNull()).select(
        shift_start("created_at").alias("shift_start"), "district", "appeal_id", "exported_at")
    first = rows.groupBy("shift_start", "district", "appeal_id").agg(F.min("exported_at").alias("first"))
    day_hours = rules.NIGHT_SHIFT_START_HOUR - rules.DAY_SHIFT_START_HOUR
    lasts = F.when(F.hour("shift_start") == rules.DAY_SHIFT_START_HOUR, day_hours).otherwise(24 - day_hours)
    known = F.col("first") <= F.col("shift_start") + F.make_dt_interval(hours=lasts + hours_after_shift)
    return first.groupBy("shift_start", "district").agg(
        F.count_if(known).alias("reported_n"), F.count(F.lit(1)).alias("final_n"), F.count_if(~known).alias("late_n"),
        F.max("first").cast("timestamp").alias("complete_at"))
