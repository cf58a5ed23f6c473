"""Rankings, top-k drill-downs and top-3 flags.

Every ranking runs on an aggregate (topics, districts, organisations or addresses with their
counts), never on fact rows.  Windows are partitioned by the drill-down level; the only
unpartitioned windows order a few dozen topics.  Ties are broken by key in binary text order
unless a rule says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.functions.columns import strip_ws
from civic_reports.operators.grid import expand, zero_fill
from civic_reports.operators.periods import CURR, PREV, period_counts, row_count


def rank_by_count(counts: DataFrame, key: str, n_col: str = "n", partition: list[str] | None = None,
                  alias: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3 ... by ``n_col`` descending, ties by ``key`` ascending; ranks never repeat."""
    spec = Window.partitionBy(*(partition or [])).orderBy(F.desc(n_col), F.asc(key))
    return counts.withColumn(alias, F.row_number().over(spec).cast("long"))


def rank_with_ties(counts: DataFrame, n_col: str, partition: list[str] | None = None, alias: str = "rank") -> DataFrame:
    """``1 + number of rows with a strictly greater value``; nulls sort last and are not greater."""
    spec = Window.partitionBy(*(partition or [])).orderBy(F.desc_nulls_last(n_col))
    return counts.withColumn(alias, F.rank().over(spec).cast("long"))


def order_by_domain(df: DataFrame, district_dim: DataFrame) -> DataFrame:
    """Sort districts in the fixed report order; other texts after them, then missing ones, total rows last."""
    with_ord = df.join(district_dim.select("district", F.col("ord").alias("_ord")), "district", "left")
    is_total = F.col("district").eqNullSafe(F.lit(rules.TOTAL))
    return with_ord.orderBy(is_total.asc(), F.asc_nulls_last("_ord"), F.asc_nulls_last("district")).drop("_ord")


def topic_counts(clean: DataFrame, by: list[str] | None = None) -> DataFrame:
    keys = (by or []) + ["topic"]
    return clean.where(F.col("topic").isNotNull()).groupBy(*keys).agg(row_count(clean).alias("n"))


def leading_topics(clean: DataFrame, k: int, by: list[str] | None = None, exclude: tuple = ()) -> DataFrame:
    """The first ``k`` topics by row count (per ``by`` group), as ``[by..], topic, n, topic_rank``."""
    counts = topic_counts(clean, by)
    if exclude:
        counts = counts.where(~F.col("topic").isin(*exclude))
    ranked = rank_by_count(counts, "topic", partition=by, alias="topic_rank")
    return ranked.where(F.col("topic_rank") <= k)


def topic_ranking(clean_quarterly: DataFrame) -> DataFrame:
    """Full topic ranking in three scopes: all rows, apartment blocks (МКД) and other objects."""
    per_segment = topic_counts(clean_quarterly, ["segment"])
    whole = per_segment.groupBy("topic").agg(F.sum("n").cast("long").alias("n")).withColumn("scope", F.lit("all"))
    scoped = whole.unionByName(per_segment.withColumnRenamed("segment", "scope"))
    return rank_by_count(scoped, "topic", partition=["scope"]).select("scope", "topic", "n", "rank")


def flag_top_metrics(summary: DataFrame, k: int = 3) -> DataFrame:
    """Top-k flags (ties at k-th place included) by count, share and rate, on 2-decimal values."""
    rows = summary.where(F.col("row_kind") != "total").select(
        "district",
        F.rint(F.col("curr").cast("double") * 100.0).alias("_c"),
        F.rint(F.col("share") * 100.0).alias("_s"),
        F.rint(F.col("rate") * 100.0).alias("_r"))
    for metric in ("_c", "_s", "_r"):
        rows = rank_with_ties(rows, metric, alias=metric + "_rank")
    def top(m):
        return (F.col(m).isNotNull() & (F.col(m + "_rank") <= k)).alias(
            {"_c": "top_count", "_s": "top_share", "_r": "top_rate"}[m])
    return rows.select("district", top("_c"), top("_s"), top("_r"))


def flag_top_cells(table: DataFrame, k: int = 3) -> DataFrame:
    """In each row of a topic x district table, flag the top-k districts with ties (zero cells take part)."""
    cells = table.where(F.col("row_kind").isin("topic", "other", "pinned") & (F.col("district") != rules.TOTAL))
    ranked = rank_with_ties(cells, "n", partition=["row_kind", "topic"], alias="_rank")
    return ranked.select("row_kind", "topic", "district", "n", (F.col("_rank") <= k).alias("top"))


def flag_top_bars(profile: DataFrame, district_dim: DataFrame, k: int = 3, tie: str = "order") -> DataFrame:
    """Exactly k marked districts per topic by n descending.

    Ties go by district order (``tie="order"``, the yearly profile) or by district name descending
    (``tie="name_desc"``, the weekly charts).
    """
    cells = profile.where(F.col("row_kind") == "cell").join(district_dim.select("district", "ord"), "district")
    second = F.asc("ord") if tie == "order" else F.desc("district")
    spec = Window.partitionBy("topic").orderBy(F.desc("n"), second)
    ranked = cells.withColumn("position", F.row_number().over(spec).cast("long"))
    return ranked.select("topic", "district", "n", "position", (F.col("position") <= k).alias("top"))


def leading_topic_districts(clean: DataFrame, district_dim: DataFrame, topics: int = 3, k: int = 3) -> DataFrame:
    """For the leading topics, the top districts with ties and a comma-joined leader list."""
    top = leading_topics(clean, topics)
    counts = (clean.join(F.broadcast(top.select("topic")), "topic", "left_semi")
              .groupBy("topic", "district").agg(row_count(clean).alias("n")))
    dims = district_dim.select("district", "ord")
    grid = expand(top.select("topic", "topic_rank"), dims.agg(F.collect_list("district")).scalar(), "district")
    cells = zero_fill(grid, counts, ["topic", "district"], ["n"]).join(dims, "district")
    ranked = rank_with_ties(cells, "n", partition=["topic"]).where(F.col("rank") <= k)
    leaders = ranked.groupBy("topic").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "ord", "district"))),
                                 lambda s: s["district"]), ", ").alias("leaders"))
    return ranked.join(leaders, "topic").select("topic", "topic_rank", "district", "n", "rank", "leaders")


def top_districts_per_topic(clean_quarterly: DataFrame, topics: int = 8, k: int | None = 3) -> DataFrame:
    """Per segment, the busiest districts (numbered without ties) of each of the leading topics."""
    top = leading_topics(clean_quarterly, topics, by=["segment"])
    counts = (clean_quarterly.where(F.col("district").isNotNull())
              .join(F.broadcast(top.select("segment", "topic")), ["segment", "topic"], "left_semi")
              .groupBy("segment", "topic", "district").agg(row_count(clean_quarterly).alias("n")))
    ranked = rank_by_count(counts, "district", partition=["segment", "topic"])
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.join(top.select("segment", "topic", "topic_rank"), ["segment", "topic"]).select(
        "segment", "topic_rank", "topic", "rank", "district", "n")


def top_subdistricts(clean_quarterly: DataFrame, topics: int = 8, districts: int = 3, k: int = 3) -> DataFrame:
    """Three-level hot spots per segment: leading topics, their top districts, their top subdistricts.

    One aggregate to ``segment x topic x district x subdistrict`` feeds all three levels; rows
    with a null subdistrict still count for their district.
    """
    top = leading_topics(clean_quarterly, topics, by=["segment"])
    fine = (clean_quarterly.where(F.col("district").isNotNull())
            .join(F.broadcast(top.select("segment", "topic")), ["segment", "topic"], "left_semi")
            .groupBy("segment", "topic", "district", "subdistrict").agg(row_count(clean_quarterly).alias("n")))
    per_district = fine.groupBy("segment", "topic", "district").agg(F.sum("n").cast("long").alias("district_n"))
    top_d = rank_by_count(per_district, "district", n_col="district_n", partition=["segment", "topic"],
                          alias="district_rank").where(F.col("district_rank") <= districts)
    subs = fine.where(F.col("subdistrict").isNotNull()).join(top_d, ["segment", "topic", "district"])
    ranked = rank_by_count(subs, "subdistrict", partition=["segment", "topic", "district"]).where(F.col("rank") <= k)
    return ranked.join(top.select("segment", "topic", "topic_rank"), ["segment", "topic"]).select(
        "segment", "topic_rank", "topic", "district_rank", "district", "district_n", "rank", "subdistrict",
        F.col("n").cast("long").alias("n"))


ADDRESS_KEYS = ("address", "subdistrict", "district")


def address_counts(clean_quarterly: DataFrame) -> DataFrame:
    """Rows per segment, topic and complete (address, subdistrict, district)."""
    rows = clean_quarterly.dropna(subset=list(ADDRESS_KEYS))
    return rows.groupBy("segment", "topic", *ADDRESS_KEYS).agg(row_count(clean_quarterly).alias("n"))


def rank_addresses(counts: DataFrame, top: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent addresses of each leading topic from their counts."""
    spec = Window.partitionBy("segment", "topic").orderBy(F.desc("n"), *[F.asc(c) for c in ADDRESS_KEYS])
    ranked = counts.withColumn("rank", F.row_number().over(spec).cast("long")).where(F.col("rank") <= k)
    return ranked.join(top.select("segment", "topic", "topic_rank"), ["segment", "topic"]).select(
        "segment", "topic_rank", "topic", "rank", *ADDRESS_KEYS, "n")


def top_addresses(clean_quarterly: DataFrame, topics: int = 8, k: int = 10) -> DataFrame:
    """Per segment and leading topic, the k most frequent (address, subdistrict, district).

    Counts every address; :func:`civic_reports.operators.sketches.top_addresses` gives the same rows and
    shuffles only the frequent ones.
    """
    top = leading_topics(clean_quarterly, topics, by=["segment"])
    leading = clean_quarterly.join(F.broadcast(top.select("segment", "topic")), ["segment", "topic"], "left_semi")
    return rank_addresses(address_counts(leading), top, k)


def top_responsibles(clean: DataFrame, days: DataFrame | None = None, topics: int = 3, districts: int = 3,
                     k: int = 3) -> DataFrame:
    """Current-period drill-down: leading topics, their districts (with ties), their top organisations.

    Cells carry curr, prev (0 when none) and the difference; a subtotal per topic sums the cells.
    Districts are compared trimmed.
    """
    rows = clean.withColumn("district", strip_ws("district"))
    counts = period_counts(rows, ["topic", "district", "responsible"], days)
    curr_n = F.sum(F.when(F.col("period") == CURR, F.col("n")).otherwise(0)).cast("long")
    prev_n = F.sum(F.when(F.col("period") == PREV, F.col("n")).otherwise(0)).cast("long")
    by_org = counts.groupBy("topic", "district", "responsible").agg(curr_n.alias("curr"), prev_n.alias("prev"))
    per_topic = by_org.groupBy("topic").agg(F.sum("curr").alias("n"))
    top = rank_by_count(per_topic, "topic", alias="topic_rank").where(F.col("topic_rank") <= topics)
    fine = by_org.join(F.broadcast(top.select("topic")), "topic")
    per_district = fine.groupBy("topic", "district").agg(F.sum("curr").alias("d_curr"))
    top_d = rank_with_ties(per_district, "d_curr", partition=["topic"], alias="d_rank").where(
        (F.col("d_rank") <= districts) & (F.col("d_curr") > 0))
    orgs = fine.where(F.col("responsible").isNotNull()).join(top_d.select("topic", "district"), ["topic", "district"])
    orgs = rank_by_count(orgs, "responsible", n_col="curr", partition=["topic", "district"], alias="o_rank").where(
        (F.col("o_rank") <= k) & (F.col("curr") > 0))
    # Cells and per-topic subtotals in one aggregate over grouping sets.
    out = orgs.groupingSets([["topic", "district", "responsible"], ["topic"]], "topic", "district", "responsible").agg(
        F.sum("prev").cast("long").alias("prev"), F.sum("curr").cast("long").alias("curr"),
        F.grouping("district").alias("_subtotal"))
    return out.select("topic", F.when(F.col("_subtotal") == 1, F.lit("subtotal")).otherwise(F.lit("cell"))
                      .alias("row_kind"), "district", "responsible", "prev", "curr",
                      (F.col("curr") - F.col("prev")).alias("diff"))


def topic_peak_day(clean: DataFrame) -> DataFrame:
    """Each topic's busiest day (earliest on a tie), its count and the number of days with rows."""
    daily = (clean.where(F.col("day").isNotNull() & F.col("topic").isNotNull())
             .groupBy("topic", "day").agg(row_count(clean).alias("n")))
    return daily.groupBy("topic").agg(
        F.max_by(F.struct("day", "n"), F.struct(F.col("n"), -F.unix_date("day"))).alias("_peak"),
        F.count(F.lit(1)).alias("days")).select(
        "topic", F.col("_peak.day").alias("peak_day"), F.col("_peak.n").cast("long").alias("n"),
        F.col("days").cast("long").alias("days"))
