"""District worklists: detail rows of the city-wide leading topics, handed to each district with
blank columns for its status notes, plus the heating-feed rows of each territory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_reports.operators.crosstab import leading_non_heating
from civic_reports.operators.periods import WEIGHT, weight_of
from civic_reports.operators.summary import heating_feed_districts

WORKLIST_COLUMNS = ("district", "appeal_id", "topic", "reason", "responsible", "address", "subdistrict",
                    "object_type", "created_at", "status_note", "note")


def district_worklist(clean_half_day: DataFrame, k: int = 10) -> DataFrame:
    """Non-heating rows of the k city-wide leading topics, with empty status_note and note columns."""
    top = leading_non_heating(clean_half_day, k).select("topic")
    rows = clean_half_day.where(~F.col("is_heating")).join(F.broadcast(top), "topic", "left_semi")
    return rows.select("district", "appeal_id", "topic", "reason", "responsible", "address", "subdistrict",
                       "object_type", "created_at", F.lit("").alias("status_note"), F.lit("").alias("note"))


def district_extracts(worklist: DataFrame, heating: DataFrame | None, district_dim: DataFrame,
                      summer: bool = False) -> DataFrame:
    """Extract rows of the territories: worklist rows (feed primary) and, unless summer, heating rows."""
    territories = district_dim.where(F.col("is_territory")).select("district")
    primary = worklist.join(territories, "district", "left_semi").select(
        "district", F.lit("primary").alias("feed"), "appeal_id", "topic", "reason", "responsible", "address",
        "subdistrict", "object_type", "created_at", "status_note", "note")
    if summer or heating is None:
        return primary
    feed = heating_feed_districts(heating).join(territories, "district", "left_semi").select(
        "district", F.lit("heating").alias("feed"), F.lit(None).cast("string").alias("appeal_id"),
        F.lit(None).cast("string").alias("topic"), "reason", F.lit(None).cast("string").alias("responsible"),
        "address", "subdistrict", F.lit(None).cast("string").alias("object_type"), "created_at",
        F.lit("").alias("status_note"), F.lit("").alias("note"))
    return primary.unionByName(feed)


def extract_sizes(clean_half_day: DataFrame, heating: DataFrame | None, district_dim: DataFrame, summer: bool = False,
                  k: int = 10) -> DataFrame:
    """Rows of every territory's extract by feed, as :func:`district_extracts` gives them; works on count tables."""
    top = leading_non_heating(clean_half_day, k).select("topic")
    rows = clean_half_day.where(~F.col("is_heating")).join(F.broadcast(top), "topic", "left_semi")
    rows = rows.select("district", F.lit("primary").alias("feed"), weight_of(rows).alias(WEIGHT))
    if heating is not None and not summer:
        rows = rows.unionByName(heating_feed_districts(heating).select(
            "district", F.lit("heating").alias("feed"), weight_of(heating).alias(WEIGHT)))
    territories = district_dim.where(F.col("is_territory")).select("district")
    return (rows.groupBy("district", "feed").agg(F.sum(WEIGHT).cast("long").alias("n"))
            .join(territories, "district", "left_semi"))


__all__ = ["district_worklist", "district_extracts", "extract_sizes", "WORKLIST_COLUMNS"]
