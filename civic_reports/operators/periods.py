"""Splitting cleaned rows into a previous and a current period by their distinct dates.

The split is decided on the table of distinct days (at most a few hundred rows per year of data),
so the only fact-sized work is one partial/final aggregate to per-day counts.  The windows below
run on that day table only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civic_reports.session import keep

PREV = "prev"
CURR = "curr"

# Optional row-weight column: a count table at a report's finest grain can stand in for the rows.
WEIGHT = "_weight"


def row_count(df: DataFrame):
    """Aggregate counting the rows of ``df``, or summing their weights when ``df`` is a count table."""
    return F.sum(WEIGHT).cast("long") if WEIGHT in df.columns else F.count(F.lit(1))


def weight_of(df: DataFrame):
    """Per-row weight: the weight column of a count table, else 1."""
    return F.col(WEIGHT).cast("long") if WEIGHT in df.columns else F.lit(1).cast("long")


def count_where(df: DataFrame, cond):
    """Aggregate: rows of ``df`` (or their weights) for which ``cond`` holds; 0 when none."""
    if WEIGHT not in df.columns:
        return F.count_if(cond)
    return F.coalesce(F.sum(F.when(cond, F.col(WEIGHT))), F.lit(0)).cast("long")


def count_table(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Rows aggregated to ``keys`` with their number in the weight column, usable in place of the rows
    by every period operator (it only needs the listed columns)."""
    return clean.groupBy(*keys).agg(row_count(clean).alias(WEIGHT))


def day_counts(clean: DataFrame) -> DataFrame:
    """Rows per non-null day (repeats included)."""
    return clean.where(F.col("day").isNotNull()).groupBy("day").agg(row_count(clean).alias("n_rows"))


def _label_days(days: DataFrame, cut) -> DataFrame:
    order = Window.orderBy("day")
    everything = Window.partitionBy(F.lit(1))
    numbered = (days.withColumn("_pos", F.row_number().over(order))
                .withColumn("_n_days", F.count(F.lit(1)).over(everything)))
    labelled = numbered.withColumn("period", F.when(F.col("_pos") <= cut, F.lit(PREV)).otherwise(F.lit(CURR)))
    return (labelled.withColumn("period_end", F.max("day").over(Window.partitionBy("period")))
            .select("day", "period", "period_end", "n_rows"))


def split_periods(clean: DataFrame) -> DataFrame:
    """Distinct days with their period: the first floor(n/2) days are ``prev``, the rest ``curr``.

    A single day is ``curr``.  Returns ``day, period, period_end, n_rows``.
    """
    return label_days(day_counts(clean))


def label_days(days: DataFrame) -> DataFrame:
    """The split of :func:`split_periods` for a table of ``day, n_rows``."""
    return _label_days(days, F.floor(F.col("_n_days") / 2))


def split_periods_at(clean: DataFrame, first_days: int = 30) -> DataFrame:
    """As :func:`split_periods`, with the first ``first_days`` distinct days forming ``prev``."""
    if first_days < 1:
        raise ValueError(f"the cut between periods must be at least 1 day, got {first_days}")
    return _label_days(day_counts(clean), F.lit(first_days))


def last_prev_day(day_totals: DataFrame, cut=None):
    """Scalar column: the last day of the previous period (null when the previous period is empty).

    ``day_totals`` has one row per distinct day.  With ``cut`` None the first floor(n/2) days are
    previous, otherwise the first ``cut`` days.  Because the split is one date, rows are labelled
    by comparing their day with it, with no join back to the day table.
    """
    numbered = (day_totals.select("day").withColumn("_pos", F.row_number().over(Window.orderBy("day")))
                .withColumn("_n_days", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))))
    limit = F.floor(F.col("_n_days") / 2) if cut is None else F.lit(int(cut))
    return numbered.where(F.col("_pos") <= limit).agg(F.max("day")).scalar()


def prev_day_of(days: DataFrame):
    """Scalar column: the last previous-period day of a day table from :func:`split_periods`."""
    return days.where(F.col("period") == PREV).agg(F.max("day")).scalar()


def label(day, last_prev):
    """``prev`` for days up to the cut date, ``curr`` after it (and for every day when there is no cut)."""
    return F.when(day <= last_prev, F.lit(PREV)).otherwise(F.lit(CURR))


def period_counts(clean: DataFrame, keys: list[str], days: DataFrame | None = None,
                  first_days: int | None = None) -> DataFrame:
    """Rows with a day aggregated to ``day x keys`` (``n``) and labelled with ``period``.

    This is the one fact-sized step of every period comparison; the split itself is decided from
    the same aggregate (summed to days).  The aggregate (days x keys, small) is kept so the split
    and the counts share one pass over the facts.
    """
    per_day = keep(clean.where(F.col("day").isNotNull()).groupBy("day", *keys).agg(row_count(clean).alias("n")))
    if days is not None:
        cut = prev_day_of(days)
    else:
        cut = last_prev_day(per_day.groupBy("day").agg(F.sum("n").alias("n_rows")), first_days)
    return per_day.withColumn("period", label(F.col("day"), cut))


def label_rows(clean: DataFrame, first_days: int | None = None, days: DataFrame | None = None) -> DataFrame:
    """Rows with a day, each with ``period`` and ``period_end``, without joining the rows to a day table.

    The day aggregate (one row per date) is kept for the query; the cut date, the last date and the
    number of dates are scalars read from it.  With fewer than two dates every row is ``curr``.
    ``days`` is the :func:`day_table` of the same rows, if the caller has made it already.
    """
    rows = clean.where(F.col("day").isNotNull())
    days = day_table(clean) if days is None else days
    cut = last_prev_day(days, first_days)
    last = days.agg(F.max("day")).scalar()
    period = label(F.col("day"), cut)
    return (rows.withColumn("period", period)
            .withColumn("period_end", F.when(F.col("period") == PREV, cut).otherwise(last)))


def day_table(clean: DataFrame) -> DataFrame:
    """Rows per non-null day, kept: whatever is read from it doesn't read ``clean`` again."""
    return keep(day_counts(clean))


def period_alerts(days: DataFrame) -> DataFrame:
    """Alerts about a day table from the split: fewer than two days, or an empty period.

    Returns ``check, subject, observed, expected`` rows (none when all is well).
    """
    summary = days.agg(F.count(F.lit(1)).alias("n_days"),
                       F.count_if(F.col("period") == PREV).alias("n_prev"),
                       F.count_if(F.col("period") == CURR).alias("n_curr"))
    few = summary.where(F.col("n_days") < 2).select(
        F.lit("too_few_dates").alias("check"), F.lit("days").alias("subject"),
        F.col("n_days").alias("observed"), F.lit(2).cast("long").alias("expected"))
    empty = summary.where((F.col("n_days") >= 2) & ((F.col("n_prev") == 0) | (F.col("n_curr") == 0))).select(
        F.lit("empty_period").alias("check"),
        F.when(F.col("n_prev") == 0, F.lit(PREV)).otherwise(F.lit(CURR)).alias("subject"),
        F.lit(0).cast("long").alias("observed"), F.lit(1).cast("long").alias("expected"))
    return few.unionByName(empty)


def stamp_latest_day(clean: DataFrame) -> DataFrame:
    """Set ``period_end`` on every row to the latest non-null day of all rows (null if none).

    The latest day comes from the kept day table, so the rows are read once for it and once for
    the output.
    """
    return clean.withColumn("period_end", day_table(clean).agg(F.max("day")).scalar())
