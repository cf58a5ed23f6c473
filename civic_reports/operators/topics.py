"""Topic-level measures: period KPIs and deltas, daily series, segment splits, reason mix,
district profiles, frequencies and per-capita subdistrict rates.

Each function aggregates the cleaned facts once (partial aggregation on the map side absorbs
hot keys) and shapes the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.functions.columns import round_half_even, whole_percent_change
from civic_reports.operators.grid import expand, zero_fill
from civic_reports.operators.periods import CURR, PREV, WEIGHT, count_where, period_counts, row_count, weight_of
from civic_reports.operators.ranking import rank_by_count


def _current_leaders(counts: DataFrame, k: int) -> DataFrame:
    """Leading topics by current-period rows, ties by topic: ``topic, rank``."""
    per_topic = counts.groupBy("topic").agg(F.sum(F.when(F.col("period") == CURR, F.col("n")).otherwise(0)).alias("c"))
    return rank_by_count(per_topic, "topic", n_col="c").where(F.col("rank") <= k).select("topic", "rank")


def _sum_period(period: str, cond=None):
    hit = F.col("period") == period
    if cond is not None:
        hit = hit & cond
    return F.sum(F.when(hit, F.col("n")).otherwise(0)).cast("long")


def topic_kpis(clean: DataFrame, days: DataFrame | None = None, k: int = 4, on_zero: str = "null") -> DataFrame:
    """For the k leading current-period topics: totals, open and closed in both periods, and change.

    ``on_zero`` decides the change when the previous total is 0: ``null`` (weekly) or ``100`` (monthly).
    """
    counts = period_counts(clean, ["topic", "status"], days)
    top = _current_leaders(counts, k)
    is_open, is_closed = F.col("status") == rules.STATUS_OPEN, F.col("status") == rules.STATUS_CLOSED
    agg = counts.join(F.broadcast(top), "topic").groupBy("topic", "rank").agg(
        _sum_period(PREV).alias("prev_total"), _sum_period(CURR).alias("curr_total"),
        _sum_period(PREV, is_open).alias("prev_open"), _sum_period(CURR, is_open).alias("curr_open"),
        _sum_period(PREV, is_closed).alias("prev_closed"), _sum_period(CURR, is_closed).alias("curr_closed"))
    change = whole_percent_change("prev_total", "curr_total")
    if on_zero == "100":
        change = F.when(F.col("prev_total") == 0, F.lit(100).cast("long")).otherwise(change)
    return agg.select("topic", F.col("rank").cast("long").alias("rank"), "prev_total", "curr_total", "prev_open",
                      "curr_open", "prev_closed", "curr_closed", change.alias("change_pct"))


def _delta_cells(counts: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Leading topics x every non-null ``key`` value seen in either period, zero-filled prev and curr."""
    per_key = counts.join(F.broadcast(top.select("topic")), "topic").groupBy("topic", key).agg(
        _sum_period(PREV).alias("prev"), _sum_period(CURR).alias("curr"))
    values = counts.where(F.col(key).isNotNull()).select(key).distinct()
    grid = expand(values, top.agg(F.collect_list("topic")).scalar(), "topic")
    return zero_fill(grid, per_key, ["topic", key], ["prev", "curr"])


def topic_district_delta(clean: DataFrame, days: DataFrame | None = None, k: int = 3) -> DataFrame:
    """Leading topics x every district seen in either period: prev, curr, diff, and a subtotal per topic."""
    counts = period_counts(clean, ["topic", "district"], days)
    top = _current_leaders(counts, k)
    cells = _delta_cells(counts, top, "district")
    # Cells and per-topic subtotals in one aggregate over grouping sets.
    out = cells.groupingSets([["topic", "district"], ["topic"]], "topic", "district").agg(
        F.sum("prev").cast("long").alias("prev"), F.sum("curr").cast("long").alias("curr"),
        F.grouping("district").alias("_subtotal"))
    return out.select("topic", F.when(F.col("_subtotal") == 1, F.lit("subtotal")).otherwise(F.lit("cell"))
                      .alias("row_kind"), "district", "prev", "curr", (F.col("curr") - F.col("prev")).alias("diff"))


def topic_status_delta(clean: DataFrame, days: DataFrame | None = None, k: int = 3) -> DataFrame:
    """Leading topics x every status seen: prev, curr, diff; a total per topic with its change to 2 decimals.

    A zero previous total gives a change of 0.
    """
    counts = period_counts(clean, ["topic", "status"], days)
    top = _current_leaders(counts, k)
    cells = _delta_cells(counts, top, "status")
    # Cells and per-topic totals in one aggregate over grouping sets; a leading topic without any status has a total of 0.
    none = top.select("topic", F.lit(None).cast("string").alias("status"), F.lit(0).alias("prev"), F.lit(0).alias("curr"))
    out = cells.unionByName(none).groupingSets([["topic", "status"], ["topic"]], "topic", "status").agg(
        F.sum("prev").cast("long").alias("prev"), F.sum("curr").cast("long").alias("curr"),
        F.grouping("status").alias("_total")).where((F.col("_total") == 1) | F.col("status").isNotNull())
    is_total = F.col("_total") == 1
    ratio = F.try_divide((F.col("curr") - F.col("prev")).cast("double") * 100.0, F.col("prev").cast("double"))
    change = F.when(~is_total, F.lit(None).cast("double")).when(F.col("prev") == 0, F.lit(0.0)).otherwise(
        round_half_even(ratio, 2))
    return out.select("topic", F.when(is_total, F.lit("total")).otherwise(F.lit("cell")).alias("row_kind"), "status",
                      "prev", "curr", (F.col("curr") - F.col("prev")).alias("diff"), change.alias("change_pct"))


def topic_daily_series(clean: DataFrame, days: DataFrame | None = None, k: int = 3) -> DataFrame:
    """Daily counts of the k leading current-period topics over both periods; empty days absent."""
    counts = period_counts(clean, ["topic"], days)
    top = _current_leaders(counts, k)
    return counts.join(F.broadcast(top.select("topic")), "topic").select("topic", "day", "n")


def topic_by_segment(clean_quarterly: DataFrame) -> DataFrame:
    """Per topic: rows on apartment blocks, on everything else, and their sum."""
    return (clean_quarterly.where(F.col("topic").isNotNull()).groupBy("topic")
            .agg(count_where(clean_quarterly, F.col("segment") == rules.APARTMENT_BLOCK).alias("mkd"),
                 count_where(clean_quarterly, F.col("segment") != rules.APARTMENT_BLOCK).alias("other"))
            .withColumn("total", F.col("mkd") + F.col("other")))


def reason_mix(clean: DataFrame) -> DataFrame:
    """Per apartment-block topic: rows per reason and the reason's share as a whole-percent fraction."""
    rows = clean.where((F.col("object_type") == rules.APARTMENT_BLOCK) & F.col("reason").isNotNull())
    counts = rows.groupBy("topic", "reason").agg(row_count(rows).alias("n"))
    topic_rows = F.sum("n").over(Window.partitionBy("topic"))
    share = F.rint(F.col("n").cast("double") * 100.0 / topic_rows.cast("double")) / 100.0
    return counts.select("topic", "reason", "n", share.alias("share"))


def topic_district_profile(clean: DataFrame, district_dim: DataFrame) -> DataFrame:
    """Every apartment-block topic x the 11 territories: count, share of territories (1 decimal) and
    rate per 1,000 (3 decimals), with a total row per topic summing the 11."""
    rows = clean.where(F.col("object_type") == rules.APARTMENT_BLOCK)
    counts = rows.groupBy("topic", "district").agg(row_count(rows).alias("n"))
    territories = district_dim.where(F.col("is_territory")).select("district", "population")
    topics = rows.where(F.col("topic").isNotNull()).select("topic").distinct()
    grid = expand(topics, territories.agg(F.collect_list("district")).scalar(), "district")
    cells = zero_fill(grid, counts, ["topic", "district"], ["n"]).join(territories, "district")
    topic_sum = F.sum("n").over(Window.partitionBy("topic"))
    share = F.when(topic_sum == 0, F.lit(0.0)).otherwise(
        round_half_even(F.col("n").cast("double") * 100.0 / topic_sum.cast("double"), 1))
    rate = round_half_even(F.col("n").cast("double") * 1000.0 / F.col("population").cast("double"), 3)
    cells = cells.select("topic", F.lit("cell").alias("row_kind"), "district", "n", share.alias("share"),
                         rate.alias("rate"))
    totals = cells.groupBy("topic").agg(F.sum("n").cast("long").alias("n"), F.sum("share").alias("share"),
                                        F.sum("rate").alias("rate")).select(
        "topic", F.lit("total").alias("row_kind"), F.lit(rules.TOTAL).alias("district"), "n", "share", "rate")
    return cells.unionByName(totals)


def topic_code_counts(clean: DataFrame) -> DataFrame:
    """Rows per topic code, for reviewing the rule tables."""
    return clean.groupBy("topic").agg(row_count(clean).alias("n"))


def frequency(clean: DataFrame, levels=("district", "topic", "subdistrict")) -> DataFrame:
    """Rows per value of each level column; null values are left out of their level only.

    One pass: each row is exploded into one (level, value) pair per level before the aggregate.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("level"), F.col(c).cast("string").alias("value"))
                                for c in levels]))
    exploded = clean.select(pairs.alias("p"), weight_of(clean).alias(WEIGHT)).select("p.level", "p.value", WEIGHT)
    return (exploded.where(F.col("value").isNotNull())
            .groupBy("level", "value").agg(row_count(exploded).alias("n")))


def subdistrict_rates(clean: DataFrame, population: DataFrame) -> DataFrame:
    """Rows and rows per 1,000 residents of every subdistrict with rows; null rate without a population."""
    counts = clean.where(F.col("subdistrict").isNotNull()).groupBy("subdistrict").agg(row_count(clean).alias("n"))
    joined = counts.join(population.select("subdistrict", F.col("population").cast("long")), "subdistrict", "left")
    return joined.select("subdistrict", "n", "population",
                         (F.try_divide(F.col("n").cast("double"), F.col("population").cast("double")) * 1000.0)
                         .alias("rate"))


def subdistrict_rates_ranked(clean: DataFrame, population: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Current-period subdistrict rates ranked by rate (nulls last, ties by name), rounded after ranking."""
    counts = period_counts(clean, ["subdistrict"], days)
    current = (counts.where((F.col("period") == CURR) & F.col("subdistrict").isNotNull())
               .groupBy("subdistrict").agg(F.sum("n").cast("long").alias("n")))
    rates = current.join(population.select("subdistrict", F.col("population").cast("long")), "subdistrict", "left")
    rates = rates.withColumn("rate", F.try_divide(F.col("n").cast("double"), F.col("population").cast("double"))
                             * 1000.0)
    spec = Window.orderBy(F.desc_nulls_last("rate"), F.asc("subdistrict"))
    ranked = rates.withColumn("rank", F.row_number().over(spec).cast("long"))
    return ranked.select("subdistrict", "n", "population", "rate", round_half_even("rate", 2).alias("rate_2"), "rank")


def distinct_addresses(clean_quarterly: DataFrame) -> DataFrame:
    """Exact number of distinct non-null addresses per segment (both segments present)."""
    segs = clean_quarterly.sparkSession.createDataFrame(
        [(rules.APARTMENT_BLOCK,), (rules.SEGMENT_OTHER,)], "segment string")
    counts = (clean_quarterly.where(F.col("address").isNotNull()).select("segment", "address").distinct()
              .groupBy("segment").agg(F.count(F.lit(1)).alias("n")))
    return zero_fill(segs, counts, ["segment"], ["n"])


def approx_distinct_addresses(clean_quarterly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per segment, within a few percent of the exact count."""
    segs = clean_quarterly.sparkSession.createDataFrame(
        [(rules.APARTMENT_BLOCK,), (rules.SEGMENT_OTHER,)], "segment string")
    counts = clean_quarterly.groupBy("segment").agg(F.approx_count_distinct("address", rsd).alias("approx_n"))
    joined = segs.join(counts, "segment", "left")
    return joined.select("segment", F.coalesce(F.col("approx_n"), F.lit(0)).cast("double").alias("approx_n"))
