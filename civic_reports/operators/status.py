"""Status counts: per-period status matrix, status totals, unknown-status alerts and the
reconciliation of the primary and heating feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.functions.columns import whole_percent_change
from civic_reports.operators.clean import _replace
from civic_reports.operators.periods import CURR, PREV, WEIGHT, count_where, period_counts, row_count, weight_of

KNOWN_STATUSES = (rules.STATUS_OPEN, rules.STATUS_CLOSED)


def period_status_matrix(clean: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Counts per period and non-null status, plus a per-period total over non-null statuses.

    ``ord`` is 1 for the current period and 2 for the previous one.
    """
    counts = period_counts(clean, ["status"], days)
    cells = (counts.where(F.col("status").isNotNull()).groupBy("period", "status")
             .agg(F.sum("n").cast("long").alias("n")).withColumn("row_kind", F.lit("cell")))
    stated = F.when(F.col("status").isNotNull(), F.col("n")).otherwise(F.lit(0))
    totals = counts.groupBy("period").agg(F.sum(stated).cast("long").alias("n")).select(
        "period", F.lit(None).cast("string").alias("status"), "n", F.lit("total").alias("row_kind"))
    out = cells.unionByName(totals)
    order = F.when(F.col("period") == CURR, F.lit(1)).otherwise(F.lit(2)).cast("long")
    return out.select("period", order.alias("ord"), "row_kind", "status", "n")


def period_total_change(matrix: DataFrame) -> DataFrame:
    """Whole-percent change of the matrix total from prev to curr (half-even, no ±1 rule; null on 0)."""
    totals = matrix.where(F.col("row_kind") == "total").agg(
        F.coalesce(F.sum(F.when(F.col("period") == PREV, F.col("n"))), F.lit(0)).cast("long").alias("prev_total"),
        F.coalesce(F.sum(F.when(F.col("period") == CURR, F.col("n"))), F.lit(0)).cast("long").alias("curr_total"))
    return totals.withColumn("change_pct", whole_percent_change("prev_total", "curr_total"))


def status_totals(clean: DataFrame) -> DataFrame:
    """Rows per non-null status, plus closed and open totals that default to 0."""
    counts = clean.where(F.col("status").isNotNull()).groupBy("status").agg(row_count(clean).alias("n"))
    per_status = counts.select(F.lit("status").alias("kind"), "status", "n")
    totals = clean.agg(count_where(clean, F.col("status") == rules.STATUS_CLOSED).alias("closed"),
                       count_where(clean, F.col("status") == rules.STATUS_OPEN).alias("open"))
    total_rows = totals.select(F.explode(F.array(
        F.struct(F.lit(rules.STATUS_CLOSED).alias("status"), F.col("closed").alias("n")),
        F.struct(F.lit(rules.STATUS_OPEN).alias("status"), F.col("open").alias("n")))).alias("t")).select(
        F.lit("total").alias("kind"), "t.status", "t.n")
    return per_status.unionByName(total_rows)


def heating_statuses(heating: DataFrame, mapping: dict = rules.HEATING_STATUS_MAP) -> DataFrame:
    """Heating-feed rows with their statuses mapped to the primary feed's open and closed."""
    return heating.withColumn("status", _replace(F.col("status"), mapping))


def _two_feeds(clean: DataFrame, heating: DataFrame | None) -> DataFrame:
    primary = clean.select("status", F.lit("primary").alias("feed"), weight_of(clean).alias(WEIGHT))
    if heating is None:
        return primary.where(F.col("status").isNotNull())
    feed = heating_statuses(heating).select("status", F.lit("heating").alias("feed"), weight_of(heating).alias(WEIGHT))
    return primary.unionByName(feed).where(F.col("status").isNotNull())


def unknown_status_alerts(clean: DataFrame, heating: DataFrame | None) -> DataFrame:
    """Per feed, every non-null status other than exactly open or closed, with its row count."""
    feeds = _two_feeds(clean, heating)
    return (feeds.where(~F.col("status").isin(*KNOWN_STATUSES))
            .groupBy("feed", "status").agg(row_count(feeds).alias("n")))


def reconcile_status(clean: DataFrame, heating: DataFrame) -> DataFrame:
    """Status counts of both feeds side by side, zero-filled, with their sum (one pass over the union)."""
    feeds = _two_feeds(clean, heating)
    counts = feeds.groupBy("status").agg(
        count_where(feeds, F.col("feed") == "primary").alias("primary"),
        count_where(feeds, F.col("feed") == "heating").alias("heating"))
    return counts.withColumn("total", F.col("primary") + F.col("heating"))
