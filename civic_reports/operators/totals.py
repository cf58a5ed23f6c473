"""Checking the printed totals of report tables against the cells that they sum up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_reports import rules

TOTAL_LABELS = (rules.TOTAL, rules.SUBTOTAL)


def labelled(table: DataFrame, report: str, place: str, section: Column | str = "") -> DataFrame:
    """A report table in the form that :func:`totals_against_cells` takes; ``place`` names its column of districts or
    subdistricts."""
    section = F.lit(section) if isinstance(section, str) else section
    return table.select(F.lit(report).alias("report"), section.alias("section"), "row_kind", "topic",
                        F.col(place).alias("place"), F.col("n").alias("value"))


def totals_against_cells(tables: DataFrame) -> DataFrame:
    """Every total of long report tables with the sum of its parts, equal or not.

    ``tables`` has ``report, section, row_kind, topic, place, value``.  A value is a total when its topic or its
    place carries a total's label.  Its parts are the plain values of the same report and section, with the
    same topic unless the topic is the total's label, and likewise the same place.  ``diff`` is above 0 where a
    total counts rows that have no cell, such as rows of unlisted districts.

    All margins of the cells come from one aggregate, and the totals are joined to them.
    """
    is_total = lambda c: F.coalesce(F.col(c).isin(*TOTAL_LABELS), F.lit(False))
    cells = tables.where(~is_total("topic") & ~is_total("place"))
    keys = ["report", "section", "topic", "place"]
    sums = cells.groupingSets([keys[:3], [*keys[:2], "place"], keys[:2]], *keys).agg(
        F.sum("value").alias("parts"), F.grouping("topic").alias("_any_topic"), F.grouping("place").alias("_any_place"))
    totals = tables.where(is_total("topic") | is_total("place")).withColumns(
        {"_any_topic": is_total("topic").cast("int"), "_any_place": is_total("place").cast("int")}).alias("t")
    sums = sums.alias("s")
    same = [F.col(f"t.{c}") == F.col(f"s.{c}") for c in ("report", "section", "_any_topic", "_any_place")]
    same += [F.when(F.col(f"t._any_{c}") == 1, F.lit(None)).otherwise(F.col(f"t.{c}")).eqNullSafe(F.col(f"s.{c}"))
             for c in ("topic", "place")]
    parts = F.coalesce("s.parts", F.lit(0)).cast("long")
    return totals.join(sums, same, "left").select(
        "t.report", "t.section", "t.row_kind", "t.topic", "t.place", F.col("t.value").alias("total"), parts.alias("parts"),
        (F.col("t.value") - parts).alias("diff"))
