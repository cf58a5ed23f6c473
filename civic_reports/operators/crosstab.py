"""Cross-tabs in long form: topic x district tables, top-10 tables and subdistrict matrices.

Each table is a long DataFrame with a ``row_kind`` column (cell, row_total, col_total, ...) so
margins are told apart from data by kind, never by label.  Facts are aggregated once to
``topic x district`` (or ``district x topic x subdistrict``); grids, margins and relabelling
happen on those aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.session import keep
from civic_reports.operators.grid import expand, zero_fill
from civic_reports.operators.periods import WEIGHT, prev_day_of, row_count
from civic_reports.operators.ranking import rank_by_count

UNLISTED = "unlisted"
CITY = "Город"


def topic_district_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("topic", "district").agg(row_count(clean).alias("n"))


def _district_names(district_dim: DataFrame):
    return district_dim.agg(F.collect_list("district")).scalar()


def topic_district_crosstab(clean: DataFrame, district_dim: DataFrame) -> DataFrame:
    """Every topic x every district_dim district, zero-filled; other districts pooled as ``unlisted``.

    Row totals, column totals and the grand total count all rows, so every margin equals the sum
    of its cells.
    """
    dims = district_dim.select("district")
    counts = topic_district_counts(clean.where(F.col("topic").isNotNull()))
    listed = counts.join(dims.withColumn("_listed", F.lit(True)), "district", "left")
    pooled = listed.withColumn("district", F.when(F.col("_listed"), F.col("district")).otherwise(F.lit(UNLISTED)))
    pooled = pooled.groupBy("topic", "district").agg(F.sum("n").cast("long").alias("n"))
    topics = counts.select("topic").distinct()
    columns = F.concat(_district_names(district_dim), F.array(F.lit(UNLISTED)))
    cells = zero_fill(expand(topics, columns, "district"), pooled, ["topic", "district"], ["n"])
    # Cells, row totals and column totals in one aggregate over grouping sets.  A row without a topic per column
    # makes column totals exist (as 0) even without rows; the grand total is a plain aggregate for the same reason.
    empty = district_dim.sparkSession.range(1).select(F.lit(None).cast("string").alias("topic"), F.explode(columns).alias("district"),
                                                      F.lit(0).alias("n"))
    out = cells.unionByName(empty).groupingSets([["topic", "district"], ["topic"], ["district"]], "topic", "district").agg(
        F.sum("n").cast("long").alias("n"), F.grouping("topic").alias("_gt"), F.grouping("district").alias("_gd"))
    out = out.where((F.col("_gt") == 1) | F.col("topic").isNotNull())
    kind = (F.when((F.col("_gt") == 0) & (F.col("_gd") == 0), F.lit("cell"))
            .when(F.col("_gt") == 0, F.lit("row_total")).otherwise(F.lit("col_total")))
    out = out.select(kind.alias("row_kind"),
                     F.when(F.col("_gt") == 1, F.lit(rules.TOTAL)).otherwise(F.col("topic")).alias("topic"),
                     F.when(F.col("_gd") == 1, F.lit(rules.TOTAL)).otherwise(F.col("district")).alias("district"), "n")
    grand = cells.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")).select(
        F.lit("grand_total").alias("row_kind"), F.lit(rules.TOTAL).alias("topic"), F.lit(rules.TOTAL).alias("district"),
        "n")
    return out.unionByName(grand)


def _topic_table(counts: DataFrame, labels: DataFrame, district_dim: DataFrame, rank_of_other: int,
                 rank_of_total: int) -> DataFrame:
    """Relabel topic counts by ``labels`` (topic -> row_kind, label, rank), pool the rest as Иные, add totals.

    Columns: every district_dim district plus the total column, which also counts rows of
    districts outside district_dim.
    """
    tagged = counts.join(F.broadcast(labels), "topic", "left")
    is_kept = F.col("row_kind").isNotNull()
    tagged = tagged.select(
        F.when(is_kept, F.col("row_kind")).otherwise(F.lit("other")).alias("row_kind"),
        F.when(is_kept, F.col("label")).otherwise(F.lit(rules.OTHER)).alias("topic"),
        F.when(is_kept, F.col("rank")).otherwise(F.lit(rank_of_other)).cast("long").alias("rank"),
        "district", "n")
    listed = tagged.join(district_dim.select("district"), "district", "left_semi")
    by_district = listed.groupBy("row_kind", "rank", "topic", "district").agg(F.sum("n").cast("long").alias("n"))
    by_total = tagged.groupBy("row_kind", "rank", "topic").agg(F.sum("n").cast("long").alias("n")).withColumn(
        "district", F.lit(rules.TOTAL))
    row_labels = labels.select("row_kind", "rank", F.col("label").alias("topic")).unionByName(
        labels.sparkSession.createDataFrame([("other", rank_of_other, rules.OTHER)], "row_kind string, rank long, topic string"))
    columns = F.concat(_district_names(district_dim), F.array(F.lit(rules.TOTAL)))
    grid = expand(row_labels, columns, "district")
    body = zero_fill(grid, by_district.unionByName(by_total), ["row_kind", "rank", "topic", "district"], ["n"])
    total = body.groupBy("district").agg(F.sum("n").cast("long").alias("n")).select(
        F.lit("total").alias("row_kind"), F.lit(rank_of_total).cast("long").alias("rank"),
        F.lit(rules.TOTAL).alias("topic"), "district", "n")
    return body.select("row_kind", "rank", "topic", "district", "n").unionByName(total)


def top10_with_other(clean: DataFrame, district_dim: DataFrame, k: int = 10) -> DataFrame:
    """The k leading topics by district, all other topics pooled as Иные (present even at 0), then the total."""
    counts = topic_district_counts(clean.where(F.col("topic").isNotNull()))
    per_topic = counts.groupBy("topic").agg(F.sum("n").alias("n"))
    top = rank_by_count(per_topic, "topic").where(F.col("rank") <= k)
    labels = top.select("topic", F.lit("topic").alias("row_kind"), F.col("topic").alias("label"),
                        F.col("rank").cast("long").alias("rank"))
    return _topic_table(counts, labels, district_dim, k + 1, k + 2)


def top10_with_heating(clean: DataFrame, district_dim: DataFrame, k: int = 10, summer: bool = False,
                       with_other: bool = True) -> DataFrame:
    """k leading non-heating topics plus the heating row (always shown unless ``summer``), then Иные and total.

    The shown rows are ranked together by their totals, ties by topic.  The digest's city table
    (``with_other=False``) has no Иные row, so its total counts the shown rows only.
    """
    if not with_other:
        return shown_rows_only(top10_with_heating(clean, district_dim, k, summer, True))
    counts = topic_district_counts(clean.where(F.col("topic").isNotNull()))
    per_topic = counts.groupBy("topic").agg(F.sum("n").alias("n"))
    top = rank_by_count(per_topic.where(F.col("topic") != rules.HEATING_TOPIC), "topic").where(F.col("rank") <= k)
    shown = top.select("topic", F.col("n").cast("long").alias("n"), F.lit("topic").alias("row_kind"))
    if not summer:
        heating = per_topic.where(F.col("topic") == rules.HEATING_TOPIC).select(F.col("n").cast("long")).agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"))
        shown = shown.unionByName(heating.select(F.lit(rules.HEATING_TOPIC).alias("topic"), "n",
                                                 F.lit("pinned").alias("row_kind")))
    ranked = rank_by_count(shown, "topic")
    labels = ranked.select("topic", "row_kind", F.col("topic").alias("label"), F.col("rank").cast("long").alias("rank"))
    extra = 0 if summer else 1
    return _topic_table(counts, labels, district_dim, k + extra + 1, k + extra + 2)


def period_topic_table(clean: DataFrame, days: DataFrame, district_dim: DataFrame, k: int = 10, led: int = 3) -> DataFrame:
    """The current period's ``k`` leading topics by district, Иные and the total; ``leader`` marks, in the
    first ``led`` topics, the districts that fewer than three others exceed."""
    rows = clean.where(F.col("day") > F.coalesce(prev_day_of(days), F.lit("0001-01-01").cast("date")))
    table = top10_with_other(rows, district_dim, k)
    listed = (F.col("row_kind") == "topic") & (F.col("rank") <= led) & (F.col("district") != rules.TOTAL)
    place = F.rank().over(Window.partitionBy("row_kind", "topic", listed).orderBy(F.desc("n")))
    return table.withColumn("leader", listed & (place <= 3))


def two_feed_topic_table(clean: DataFrame, heating: DataFrame, district_dim: DataFrame, summer: bool | None = None,
                         k: int = 10) -> DataFrame:
    """``k`` leading primary topics and the heating topic's row, which also counts the heating feed; then Иные
    and the total.  In summer, when the feed is empty, there is no heating row."""
    district = F.when(F.col("district").isin("НАО", "ТАО"), F.lit("ТиНАО")).otherwise(F.col("district"))
    feed = heating.select(F.lit(rules.HEATING_TOPIC).alias("topic"), district.alias("district")).where("district IS NOT NULL")
    if summer is None:
        summer = feed.isEmpty()
    counts = topic_district_counts(clean.where(F.col("topic").isNotNull()))
    fed = feed.groupBy("topic", "district").agg(F.count("*").alias(WEIGHT))
    both = counts.select("topic", "district", F.col("n").alias(WEIGHT)).unionByName(fed)
    table = top10_with_heating(both, district_dim, k, summer)
    kind = F.when(F.col("row_kind") == "pinned", F.lit("heating")).otherwise(F.col("row_kind"))
    rank = F.when(F.col("row_kind") == "other", k + 2).when(F.col("row_kind") == "total", k + 3).otherwise(F.col("rank"))
    return table.withColumn("row_kind", kind).withColumn("rank", rank.cast("long"))


def two_feed_digest(clean: DataFrame, heating: DataFrame, district_dim: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading primary topics and the heating topic, by territory and by subdistrict within each territory.

    The city is a section whose places are the territories; each territory is a section whose places are the subdistricts
    that its rows hold.  Heating counts the feed's rows and primary rows of that topic.  Row totals also count rows
    without a place of their own.  Every section has all topics, also without rows.
    """
    district = F.when(F.col("district").isin(*rules.DISTRICT_ALIASES), F.lit("ТиНАО")).otherwise(F.col("district"))
    fed = heating.select(F.lit(rules.HEATING_TOPIC).alias("topic"), district.alias("district"), "subdistrict").where(
        "district IS NOT NULL").groupBy("topic", "district", "subdistrict").agg(F.count("*").alias(WEIGHT))
    counts = clean.groupBy("topic", "district", "subdistrict").agg(row_count(clean).alias(WEIGHT))
    shown = leading_non_heating(clean, k).select("topic").union(clean.sparkSession.createDataFrame([(rules.HEATING_TOPIC,)], "topic string"))
    territories = district_dim.where(F.col("is_territory")).select("district", F.lit(True).alias("_own"))
    rows = counts.unionByName(fed).join(F.broadcast(shown), "topic", "left_semi").join(territories, "district", "left")
    sections = F.array(F.struct(F.lit(CITY).alias("section"), F.when(F.col("_own"), F.col("district")).alias("place")),
                       F.struct(F.when(F.col("_own"), F.col("district")).alias("section"), F.col("subdistrict").alias("place")))
    fine = keep(rows.select("topic", WEIGHT, F.inline(sections)).where("section IS NOT NULL").groupBy("section", "topic", "place")
                .agg(F.sum(WEIGHT).alias("n")))
    topics = shown.agg(F.collect_list("topic")).scalar()
    places = fine.where("place IS NOT NULL").select("section", "place").union(
        territories.select(F.lit(CITY), "district")).distinct()
    cells = zero_fill(expand(places, topics, "topic"), fine, ["section", "topic", "place"], ["n"])
    every = territories.select(F.col("district").alias("section")).union(territories.sparkSession.createDataFrame([(CITY,)], "section string"))
    row_totals = zero_fill(expand(every, topics, "topic"), fine.groupBy("section", "topic").agg(F.sum("n").alias("n")), ["section", "topic"], ["n"])
    total = F.lit(rules.SUBTOTAL)
    parts = [cells.withColumn("row_kind", F.lit("cell")),
             row_totals.withColumns({"row_kind": F.lit("row_total"), "place": total}),
             cells.groupBy("section", "place").agg(F.sum("n").alias("n")).withColumns({"row_kind": F.lit("col_total"), "topic": total}),
             row_totals.groupBy("section").agg(F.sum("n").alias("n")).withColumns({"row_kind": F.lit("grand_total"), "topic": total, "place": total})]
    columns = ["section", "row_kind", "topic", "place", "n"]
    return parts[0].select(columns).union(parts[1].select(columns)).union(parts[2].select(columns)).union(parts[3].select(columns))


def shown_rows_only(table: DataFrame) -> DataFrame:
    """A top-topics table without its Иные row, its total row (ranked after the shown rows) recounted
    over the shown rows only."""
    shown = table.where(F.col("row_kind").isin("topic", "pinned"))
    total = shown.groupBy("district").agg(F.sum("n").cast("long").alias("n"),
                                          (F.max("rank") + 1).cast("long").alias("rank")).select(
        F.lit("total").alias("row_kind"), "rank", F.lit(rules.TOTAL).alias("topic"), "district", "n")
    return shown.unionByName(total)


def leading_non_heating(clean: DataFrame, k: int = 10) -> DataFrame:
    """City-wide leading topics other than the heating topic: ``topic, topic_rank``."""
    per_topic = (clean.where(F.col("topic").isNotNull() & (F.col("topic") != rules.HEATING_TOPIC))
                 .groupBy("topic").agg(row_count(clean).alias("n")))
    return rank_by_count(per_topic, "topic", alias="topic_rank").where(F.col("topic_rank") <= k).select(
        "topic", "topic_rank")


def subdistrict_matrix(clean_half_day: DataFrame, district_dim: DataFrame, k: int = 10) -> DataFrame:
    """Per territory: the city-wide leading topics plus heating x the subdistricts seen, with totals.

    Columns are the non-null subdistricts seen in the territory's rows of the shown topics (heating
    included).  Row totals count all rows of the topic in the territory, null subdistricts
    included, and are there (as 0) for a territory without rows too; the grand total sums them.
    """
    shown = leading_non_heating(clean_half_day, k).select("topic").unionByName(
        clean_half_day.sparkSession.createDataFrame([(rules.HEATING_TOPIC,)], "topic string"))
    territories = district_dim.where(F.col("is_territory")).select("district")
    rows = (clean_half_day.join(territories, "district", "left_semi")
            .join(F.broadcast(shown), "topic", "left_semi"))
    fine = keep(rows.groupBy("district", "topic", "subdistrict").agg(row_count(rows).alias("n")))
    subs = fine.where(F.col("subdistrict").isNotNull()).select("district", "subdistrict").distinct()
    topics = shown.agg(F.collect_list("topic")).scalar()
    cells = zero_fill(expand(subs, topics, "topic"), fine.where(F.col("subdistrict").isNotNull()),
                      ["district", "topic", "subdistrict"], ["n"])
    cells = cells.select("district", F.lit("cell").alias("row_kind"), "topic", "subdistrict", "n")
    row_totals = fine.groupBy("district", "topic").agg(F.sum("n").cast("long").alias("n"))
    row_totals = zero_fill(expand(territories, topics, "topic"), row_totals, ["district", "topic"], ["n"]).select(
        "district", F.lit("row_total").alias("row_kind"), "topic", F.lit(rules.SUBTOTAL).alias("subdistrict"), "n")
    col_totals = cells.groupBy("district", "subdistrict").agg(F.sum("n").cast("long").alias("n")).select(
        "district", F.lit("col_total").alias("row_kind"), F.lit(rules.SUBTOTAL).alias("topic"), "subdistrict", "n")
    grand = row_totals.groupBy("district").agg(F.sum("n").cast("long").alias("n")).select(
        "district", F.lit("grand_total").alias("row_kind"), F.lit(rules.SUBTOTAL).alias("topic"),
        F.lit(rules.SUBTOTAL).alias("subdistrict"), "n")
    return cells.unionByName(row_totals).unionByName(col_totals).unionByName(grand)


def district_topic_matrix(clean_quarterly: DataFrame, district_dim: DataFrame, k: int = 8) -> DataFrame:
    """Per segment: district_dim districts x the segment's k leading topics, district totals over all topics,
    and total rows over the listed districts (per kept topic and for all topics)."""
    seg_segments = clean_quarterly.sparkSession.createDataFrame(
        [(rules.APARTMENT_BLOCK,), (rules.SEGMENT_OTHER,)], "segment string")
    fine = (clean_quarterly.join(district_dim.select("district"), "district", "left_semi")
            .groupBy("segment", "district", "topic").agg(row_count(clean_quarterly).alias("n")))
    per_topic = (clean_quarterly.where(F.col("topic").isNotNull()).groupBy("segment", "topic")
                 .agg(row_count(clean_quarterly).alias("n")))
    top = rank_by_count(per_topic, "topic", partition=["segment"], alias="topic_rank").where(F.col("topic_rank") <= k)
    districts = _district_names(district_dim)
    grid = expand(top.select("segment", "topic", "topic_rank"), districts, "district")
    cells = zero_fill(grid, fine, ["segment", "district", "topic"], ["n"]).select(
        "segment", F.lit("cell").alias("row_kind"), "district", F.col("topic_rank").cast("long").alias("topic_rank"),
        "topic", "n")
    per_district = fine.groupBy("segment", "district").agg(F.sum("n").cast("long").alias("n"))
    district_totals = zero_fill(expand(seg_segments, districts, "district"), per_district, ["segment", "district"],
                                ["n"]).select("segment", F.lit("district_total").alias("row_kind"), "district",
                                              F.lit(None).cast("long").alias("topic_rank"),
                                              F.lit(None).cast("string").alias("topic"), "n")
    topic_totals = cells.groupBy("segment", "topic", "topic_rank").agg(F.sum("n").cast("long").alias("n")).select(
        "segment", F.lit("total_row").alias("row_kind"), F.lit(rules.TOTAL).alias("district"), "topic_rank", "topic", "n")
    all_total = district_totals.groupBy("segment").agg(F.sum("n").cast("long").alias("n")).select(
        "segment", F.lit("total_row").alias("row_kind"), F.lit(rules.TOTAL).alias("district"),
        F.lit(None).cast("long").alias("topic_rank"), F.lit(None).cast("string").alias("topic"), "n")
    return cells.unionByName(district_totals).unionByName(topic_totals).unionByName(all_total)


__all__ = ["topic_district_crosstab", "top10_with_other", "top10_with_heating", "subdistrict_matrix",
           "district_topic_matrix", "leading_non_heating"]
