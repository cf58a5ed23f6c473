"""Report bundles: each report is a set of named result tables built from one cleaned input.

A report counts its cleaned rows once, at the finest grain its tables need, and derives them from
that table, which is written to the shared folder; each call counts anew.  ``report_cells`` flattens any bundle into one long table for renderers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civic_reports import rules
from civic_reports.session import keep
from civic_reports.functions.columns import (first_part, format_count, format_decimal, headline_percent_change,
                                             shift_bounds, trend_label)
from civic_reports.operators import crosstab, quality, ranking, status, summary, topics, worklist
from civic_reports.operators.clean import clean_appeals
from civic_reports.operators.periods import (WEIGHT, count_table, period_alerts, split_periods,
                                             split_periods_at)

#: The shift whose report is made in the morning; it covers the night before.
MORNING = "08:00"


def headline_from_summary(summary_table: DataFrame) -> DataFrame:
    """Headline change computed from a summary's total row (prev against curr)."""
    total = summary_table.where(F.col("row_kind") == "total")
    return total.select("prev", "curr", headline_percent_change("prev", "curr").alias("change_pct"))


DAILY_GRAIN = ["district", "topic", "status"]
HALF_DAY_GRAIN = ["district", "topic", "status", "is_heating", "subdistrict"]
QUARTERLY_GRAIN = ["segment", "topic", "district", "subdistrict"]
YEARLY_GRAIN = ["topic", "reason", "district", "object_type"]


def daily_report(appeals: DataFrame, registry: DataFrame, district_dim: DataFrame, baselines: DataFrame,
                 report_date=None, shift: str = MORNING) -> dict[str, DataFrame]:
    """District summary against typed baselines, headline, top-10 with Иные, leaders, highlights, statuses.

    Every table is derived from one kept count table (district x topic x status).
    """
    clean = keep(count_table(clean_appeals(appeals, registry, rules.DAILY), DAILY_GRAIN))
    summ = summary.district_summary_baseline(clean, district_dim, baselines, report_date, shift)
    top10 = crosstab.top10_with_other(clean, district_dim)
    return {
        "summary": summ,
        "headline": headline_from_summary(summ),
        "top10": top10,
        "top_cells": ranking.flag_top_cells(top10),
        "highlights": ranking.flag_top_metrics(summ),
        "leaders": ranking.leading_topic_districts(clean, district_dim),
        "statuses": status.status_totals(clean),
        "status_alerts": status.unknown_status_alerts(clean, None),
    }


def district_digest(clean_half_day: DataFrame, heating: DataFrame | None, district_dim: DataFrame,
                    summer: bool = False, top_topics: DataFrame | None = None) -> dict[str, DataFrame]:
    """City table with heating, per-territory subdistrict matrices, coverage alerts and the size of each extract.

    ``clean_half_day`` may be a count table.  The extracts' rows are as many as the appeals, so they are files of
    their own (``sinks.write_district_extracts``), not cells of the digest.  A top-topics table already built for
    the shift report can be passed as ``top_topics``.
    """
    city = (crosstab.shown_rows_only(top_topics) if top_topics is not None
            else crosstab.top10_with_heating(clean_half_day, district_dim, summer=summer, with_other=False))
    return {
        "city_table": city,
        "subdistrict_matrix": crosstab.subdistrict_matrix(clean_half_day, district_dim),
        "coverage_alerts": quality.subdistrict_coverage_alerts(clean_half_day, district_dim),
        "extracts": worklist.extract_sizes(clean_half_day, heating, district_dim, summer),
    }


def covered_shift(baselines: DataFrame, report_date=None, shift: str = MORNING) -> DataFrame:
    """One row with the ``start`` and ``end`` of the shift that a report covers; by default that of the latest baselines."""
    latest = baselines.agg(F.max("report_date").alias("latest"))
    day = F.coalesce(F.lit(report_date).cast("date"), F.col("latest"))
    return latest.select(shift_bounds(day, shift == MORNING).alias("bounds")).select("bounds.start", "bounds.end")


def half_day_report(appeals: DataFrame, registry: DataFrame, district_dim: DataFrame, baselines: DataFrame,
                    heating: DataFrame | None = None, report_date=None, shift: str = MORNING,
                    summer: bool = False) -> dict[str, DataFrame]:
    """Shift report: heating split from the primary feed by reason, summary against the typed
    baseline, top topics with heating, cross-tab, leaders, status reconciliation and the digest.

    All tables are derived from one kept count table.
    """
    clean = keep(count_table(clean_appeals(appeals, registry, rules.HALF_DAY), HALF_DAY_GRAIN))
    summ = summary.district_summary_baseline(clean, district_dim, baselines, report_date, shift)
    table = crosstab.top10_with_heating(clean, district_dim, summer=summer)
    primary = clean.where(~F.col("is_heating"))
    heating_rows = clean.where(F.col("is_heating")).select("status", WEIGHT)
    out = {
        "covered": covered_shift(baselines, report_date, shift),
        "district_counts": summary.heating_district_counts(clean, district_dim),
        "summary": summ,
        "headline": headline_from_summary(summ),
        "highlights": ranking.flag_top_metrics(summ),
        "top_topics": table,
        "top_cells": ranking.flag_top_cells(table),
        "crosstab": crosstab.topic_district_crosstab(clean, district_dim),
        "leaders": ranking.leading_topic_districts(primary, district_dim),
        "statuses": status.reconcile_status(primary, heating_rows),
    }
    for name, df in district_digest(clean, heating, district_dim, summer, top_topics=table).items():
        out["digest_" + name] = df
    return out


def two_feed_report(appeals: DataFrame, heating: DataFrame | None, registry: DataFrame, district_dim: DataFrame,
                    baselines: DataFrame, report_date=None, shift: str = MORNING) -> dict[str, DataFrame]:
    """Shift report from a primary export and a separate heating feed, with the digest of both; no feed means
    summer mode.

    The primary export is reduced to a kept count table (district x topic x status x subdistrict) first.
    """
    clean = keep(count_table(clean_appeals(appeals, registry, rules.DAILY), [*DAILY_GRAIN, "subdistrict"]))
    summer = heating is None
    feed = heating if heating is not None else clean.sparkSession.createDataFrame(
        [], "district string, subdistrict string, status string")
    summ = summary.district_summary_baseline(clean, district_dim, baselines, report_date, shift)
    table = crosstab.two_feed_topic_table(clean, feed, district_dim, summer)
    fed = summary.heating_feed_districts(feed).where("district IS NOT NULL").select(
        "district", F.lit(rules.HEATING_TOPIC).alias("topic"), first_part("subdistrict").alias("subdistrict"))
    both = keep(clean.select("district", "topic", "subdistrict", WEIGHT)
                .unionByName(count_table(fed, ["district", "topic", "subdistrict"]))
                .withColumn("is_heating", F.col("topic").eqNullSafe(F.lit(rules.HEATING_TOPIC))))
    digest = district_digest(both, heating, district_dim, summer)
    return {
        "covered": covered_shift(baselines, report_date, shift),
        "district_counts": summary.two_feed_district_counts(clean, feed, district_dim),
        "summary": summ,
        "headline": headline_from_summary(summ),
        "highlights": ranking.flag_top_metrics(summ),
        "top_topics": table,
        "top_cells": ranking.flag_top_cells(table),
        "leaders": ranking.leading_topic_districts(clean, district_dim),
        "statuses": status.reconcile_status(clean, feed),
        "status_alerts": status.unknown_status_alerts(clean, feed),
        "summer": clean.sparkSession.createDataFrame([(summer,)], "summer boolean"),
        **{"digest_" + name: df for name, df in digest.items()},
    }


def _period_tables(clean: DataFrame, days: DataFrame, district_dim: DataFrame, population: DataFrame,
                   on_zero: str) -> dict[str, DataFrame]:
    """The tables of the weekly and monthly reports; each period also carries its real first and last day."""
    matrix = status.period_status_matrix(clean, days)
    summ = summary.district_summary(clean, district_dim, days)
    return {
        "periods": days,
        "period_ranges": days.groupBy("period").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                                    F.count(F.lit(1)).alias("n_days")),
        "period_alerts": period_alerts(days),
        "status_matrix": matrix,
        "total_change": status.period_total_change(matrix),
        "summary": summ,
        "headline": summary.headline_change(clean, days),
        "highlights": ranking.flag_top_metrics(summ),
        "topic_kpis": topics.topic_kpis(clean, days, on_zero=on_zero),
        "topic_district_delta": topics.topic_district_delta(clean, days),
        "topic_status_delta": topics.topic_status_delta(clean, days),
        "topic_daily_series": topics.topic_daily_series(clean, days),
        "topic_peak_day": ranking.topic_peak_day(clean),
        "top_topics": crosstab.period_topic_table(clean, days, district_dim),
        "top_responsibles": ranking.top_responsibles(clean, days),
        "subdistrict_rates": topics.subdistrict_rates_ranked(clean, population, days),
    }


PERIOD_GRAIN = ["day", "topic", "district", "status", "responsible", "subdistrict"]


def period_grain_counts(appeals: DataFrame, registry: DataFrame) -> DataFrame:
    """Cleaned rows counted at the finest grain the weekly and monthly tables need.

    Every table of those reports is derived from this count table, which is far smaller than the
    rows (days x topics x statuses x organisations x their districts and subdistricts), so it is
    kept instead of the rows.
    """
    return keep(count_table(clean_appeals(appeals, registry, rules.PERIODIC), PERIOD_GRAIN))


def weekly_report(appeals: DataFrame, registry: DataFrame, district_dim: DataFrame,
                  population: DataFrame) -> dict[str, DataFrame]:
    """Two-period weekly comparison: the dates are split in half."""
    counts = period_grain_counts(appeals, registry)
    days = keep(split_periods(counts))
    return _period_tables(counts, days, district_dim, population, on_zero="null")


def monthly_report(appeals: DataFrame, registry: DataFrame, district_dim: DataFrame, population: DataFrame,
                   first_days: int = 30) -> dict[str, DataFrame]:
    """Monthly comparison: the first ``first_days`` dates form the previous period; a topic with no
    previous rows shows a 100 percent change."""
    counts = period_grain_counts(appeals, registry)
    days = keep(split_periods_at(counts, first_days))
    return _period_tables(counts, days, district_dim, population, on_zero="100")


def quarterly_report(appeals: DataFrame, registry: DataFrame, district_dim: DataFrame,
                     population: DataFrame) -> dict[str, DataFrame]:
    """District rates per 100,000, topic counts per segment, district-topic matrices and hot spots.

    The rows are read once, to count them by address.  The two address tables come from these counts, and all
    others from the same counts summed to segment x topic x district x subdistrict.
    """
    addresses = keep(count_table(clean_appeals(appeals, registry, rules.QUARTERLY), [*QUARTERLY_GRAIN, "address"]))
    clean = keep(count_table(addresses, QUARTERLY_GRAIN))
    return {
        "district_rates": summary.district_rates(clean, district_dim),
        "topic_ranking": ranking.topic_ranking(clean),
        "topic_by_segment": topics.topic_by_segment(clean),
        "district_topic_matrix": crosstab.district_topic_matrix(clean, district_dim),
        "top_districts": ranking.top_districts_per_topic(clean),
        "top_subdistricts": ranking.top_subdistricts(clean),
        "top_addresses": ranking.top_addresses(addresses),
        "subdistrict_rates": topics.subdistrict_rates(clean, population),
        "distinct_addresses": topics.distinct_addresses(addresses),
    }


def yearly_report(appeals: DataFrame, registry: DataFrame, district_dim: DataFrame) -> dict[str, DataFrame]:
    """Profile of every apartment-block topic: reason mix, district counts, shares, rates, top-3 marks."""
    clean = keep(count_table(clean_appeals(appeals, registry, rules.PERIODIC), YEARLY_GRAIN))
    profile = topics.topic_district_profile(clean, district_dim)
    mkd = clean.where(F.col("object_type") == rules.APARTMENT_BLOCK)
    return {
        "topic_ranking": ranking.rank_by_count(ranking.topic_counts(mkd), "topic"),
        "reason_mix": topics.reason_mix(clean).withColumn("share", F.rint(F.col("share") * 100.0)),
        "district_profile": profile,
        "top_bars": ranking.flag_top_bars(profile, district_dim),
    }


def report_cells(tables: dict[str, DataFrame], rate_places: int = 2, zero_up: bool = False) -> DataFrame:
    """Flatten named result tables to ``table, row_key, col_key, value, text``.

    Text columns form the row key (joined with ' | '); every numeric or boolean column becomes
    one cell.  Counts are shown with space-separated thousands, rates with ``rate_places`` decimals, other
    numbers with two, all with a decimal comma; shares get a percent sign (exactly 100 shows as ``100%``) and changes an
    arrow by their sign.
    """
    parts = []
    for name, df in tables.items():
        keys = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.DateType,
                                                                           T.TimestampType))]
        values = [f for f in df.schema.fields if isinstance(f.dataType, (T.LongType, T.IntegerType, T.DoubleType,
                                                                         T.BooleanType))]
        if not values:
            values_cols = [F.struct(F.lit("rows").alias("col_key"), F.lit(1.0).alias("value"),
                                    F.lit("1").alias("text"))]
        else:
            values_cols = []
            for f in values:
                c = F.col(f.name)
                if isinstance(f.dataType, T.BooleanType):
                    v, text = c.cast("double"), F.when(c, F.lit("✓")).otherwise(F.lit(""))
                elif f.name == "change_pct":
                    whole = format_count(c) if not isinstance(f.dataType, T.DoubleType) else format_decimal(c, 2)
                    v, text = c.cast("double"), trend_label(F.concat(whole, F.lit("%")), c, zero_up)
                elif f.name == "share":
                    v, text = c, F.when(c == 100.0, F.lit("100%")).otherwise(format_decimal(c, 2, "%"))
                elif isinstance(f.dataType, T.DoubleType):
                    v, text = c, format_decimal(c, rate_places if f.name == "rate" else 2)
                else:
                    v, text = c.cast("double"), format_count(c)
                values_cols.append(F.struct(F.lit(f.name).alias("col_key"), v.alias("value"), text.alias("text")))
        row_key = F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys \
            else F.lit("")
        parts.append(df.select(F.lit(name).alias("table"), row_key.alias("row_key"),
                               F.explode(F.array(*values_cols)).alias("_c"))
                     .select("table", "row_key", "_c.col_key", "_c.value", "_c.text"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
