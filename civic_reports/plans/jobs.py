"""Jobs: each function takes a session and the folder holding the input tables and returns the
result DataFrame of one report table, lazily.

They wire the operators to the tables they read.  Writers and report bundles live in
``civic_reports.sources.sinks`` and ``civic_reports.plans.reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.operators import (crosstab, history, incidents, outcomes, quality, ranking, resolve, review, sampling, state,
                                     sketches, status, summary, topics, totals, worklist)
from civic_reports.operators.clean import clean_appeals
from civic_reports.operators import periods
from civic_reports.operators.periods import count_table, stamp_latest_day
from civic_reports.plans import reports
from civic_reports.session import keep
from civic_reports.sources import exports, sinks
from civic_reports.streaming import shifts
from civic_reports.tables import Inputs


def _clean(spark: SparkSession, base: str, profile: rules.Profile) -> DataFrame:
    t = Inputs(spark, base)
    return clean_appeals(t.appeals, t.address_registry, profile)


def periodic(spark, base):
    """Appeal rows cleaned by the weekly and monthly rules."""
    return _clean(spark, base, rules.PERIODIC)


def daily(spark, base):
    """Appeal rows cleaned by the daily-report rules."""
    return _clean(spark, base, rules.DAILY)


def half_day(spark, base):
    """Appeal rows cleaned by the shift-report rules, heating rows flagged."""
    return _clean(spark, base, rules.HALF_DAY)


def quarterly(spark, base):
    """Appeal rows cleaned by the quarterly rules, tagged with their object segment."""
    return _clean(spark, base, rules.QUARTERLY)


def counted(clean: DataFrame, *keys: str) -> DataFrame:
    """Cleaned rows counted by ``keys``, kept so that a job with several steps reads the rows once."""
    return keep(count_table(clean, list(keys)))


def heating_feed(spark, base):
    """The typed heating feed (banner rows dropped)."""
    return exports.ingest_heating_exports(Inputs(spark, base).heating_appeals)


# Cleaning -------------------------------------------------------------------------------------

def clean_appeals_periodic(spark, base):
    """Cleaned rows of the weekly and monthly reports."""
    return periodic(spark, base)


def clean_appeals_half_day(spark, base):
    """Cleaned rows of the shift report, with the heating flag."""
    return half_day(spark, base)


def clean_appeals_daily(spark, base):
    """Cleaned rows of the daily report."""
    return daily(spark, base)


def clean_appeals_quarterly(spark, base):
    """Cleaned rows of the quarterly report, with the object segment."""
    return quarterly(spark, base)


def clean_appeals_export(spark, base):
    """The clean-only export: periodic cleaning, every row stamped with the latest date."""
    return stamp_latest_day(_clean(spark, base, rules.EXPORT))


# Periods and summaries ------------------------------------------------------------------------

def split_periods(spark, base):
    """Distinct dates split into a previous and a current half."""
    return periods.split_periods(periodic(spark, base))


def split_periods_at(spark, base, first_days: int = 30):
    """Distinct dates split after the first ``first_days`` dates."""
    return periods.split_periods_at(periodic(spark, base), first_days)


def district_summary(spark, base):
    """Per district and in total: previous and current counts, share and rate per 1,000 residents."""
    return summary.district_summary(periodic(spark, base), Inputs(spark, base).district_dim)


def district_summary_baseline(spark, base):
    """District summary of the daily and shift reports against typed baselines."""
    t = Inputs(spark, base)
    return summary.district_summary_baseline(daily(spark, base), t.district_dim, t.baselines)


def headline_change(spark, base):
    """Whole-percent change of the total count, never 0 for a real change."""
    return summary.headline_change(periodic(spark, base))


def district_rates_100k(spark, base):
    """Appeals per 100,000 residents per listed district, with the city-wide rate."""
    return summary.district_rates(quarterly(spark, base), Inputs(spark, base).district_dim)


def heating_district_counts(spark, base):
    """Primary and heating counts per district in the shift report, and their sum."""
    return summary.heating_district_counts(half_day(spark, base), Inputs(spark, base).district_dim)


def two_feed_district_counts(spark, base):
    """District counts of the primary export and the separate heating feed side by side."""
    return summary.two_feed_district_counts(daily(spark, base), heating_feed(spark, base),
                                            Inputs(spark, base).district_dim)


def weekly_summary_backfill(spark, base):
    """Week-on-week district comparison for every week of the history."""
    return summary.weekly_summary_backfill(periodic(spark, base), Inputs(spark, base).district_dim)


def district_frequency(spark, base):
    """Rows per district, topic and subdistrict value."""
    return topics.frequency(periodic(spark, base))


def topic_code_counts(spark, base):
    """Rows per topic code, for reviewing the rule tables."""
    return topics.topic_code_counts(periodic(spark, base))


# Status ---------------------------------------------------------------------------------------

def period_status_matrix(spark, base):
    """Counts per period and status with a per-period total."""
    return status.period_status_matrix(periodic(spark, base))


def period_total_change(spark, base):
    """Whole-percent change of the status-matrix total."""
    return status.period_total_change(status.period_status_matrix(periodic(spark, base)))


def status_totals(spark, base):
    """Rows per status, with closed and open totals."""
    return status.status_totals(counted(daily(spark, base), "status"))


def unknown_status_alerts(spark, base):
    """Statuses other than open and closed, per feed."""
    return status.unknown_status_alerts(daily(spark, base), heating_feed(spark, base))


def reconcile_status(spark, base):
    """Status counts of both feeds side by side with their sum."""
    return status.reconcile_status(daily(spark, base), heating_feed(spark, base))


# Topics ---------------------------------------------------------------------------------------

def topic_kpis(spark, base):
    """Totals, open and closed counts and change for the four leading topics."""
    return topics.topic_kpis(periodic(spark, base))


def topic_district_delta(spark, base):
    """Leading topics by district: previous, current, difference and subtotals."""
    return topics.topic_district_delta(periodic(spark, base))


def topic_status_delta(spark, base):
    """Leading topics by status: previous, current, difference and total change."""
    return topics.topic_status_delta(periodic(spark, base))


def topic_daily_series(spark, base):
    """Daily counts of the three leading topics."""
    return topics.topic_daily_series(periodic(spark, base))


def topic_peak_day(spark, base):
    """Each topic's busiest day."""
    return ranking.topic_peak_day(periodic(spark, base))


def subdistrict_rates_ranked(spark, base):
    """Current-period appeals per 1,000 residents of each subdistrict, ranked."""
    return topics.subdistrict_rates_ranked(periodic(spark, base), Inputs(spark, base).subdistrict_population)


def subdistrict_rates(spark, base):
    """Appeals per 1,000 residents of each subdistrict over the whole input."""
    return topics.subdistrict_rates(quarterly(spark, base), Inputs(spark, base).subdistrict_population)


def topic_by_segment(spark, base):
    """Per topic, appeals on apartment blocks and on everything else."""
    return topics.topic_by_segment(quarterly(spark, base))


def reason_mix(spark, base):
    """Per apartment-block topic, rows per reason and the reason's share."""
    return topics.reason_mix(periodic(spark, base))


def topic_district_profile(spark, base):
    """Apartment-block topics across the territories: counts, shares and rates."""
    return topics.topic_district_profile(counted(periodic(spark, base), "object_type", "topic", "district"),
                                         Inputs(spark, base).district_dim)


def distinct_addresses(spark, base):
    """Exact number of distinct addresses per object segment."""
    return topics.distinct_addresses(quarterly(spark, base))


def approx_distinct_addresses(spark, base):
    """Estimated number of distinct addresses per object segment."""
    return topics.approx_distinct_addresses(quarterly(spark, base))


def rolling_distinct_addresses(spark, base):
    """Distinct addresses of the 7, 30 and 90 days up to each day, from daily sketches."""
    return sketches.rolling_distinct_addresses(keep(sketches.daily_address_sketches(quarterly(spark, base))))


# Rankings -------------------------------------------------------------------------------------

def topic_ranking(spark, base):
    """Full topic ranking, city-wide and per object segment."""
    return ranking.topic_ranking(quarterly(spark, base))


def flag_top_metrics(spark, base):
    """Top-three districts with ties by count, share and rate."""
    return ranking.flag_top_metrics(district_summary(spark, base))


def flag_top_cells(spark, base):
    """Top-three districts with ties in every row of the top-10 table."""
    return ranking.flag_top_cells(top10_with_other(spark, base))


def flag_top_bars(spark, base):
    """Exactly three marked territories per topic in the yearly profile."""
    return ranking.flag_top_bars(topic_district_profile(spark, base), Inputs(spark, base).district_dim)


def leading_topic_districts(spark, base):
    """Leading districts (with ties) of the three leading topics, with a leader list."""
    return ranking.leading_topic_districts(counted(daily(spark, base), "topic", "district"),
                                           Inputs(spark, base).district_dim)


def top_districts_per_topic(spark, base):
    """Per segment, the three busiest districts of the eight leading topics."""
    return ranking.top_districts_per_topic(counted(quarterly(spark, base), "segment", "topic", "district"))


def top_subdistricts(spark, base):
    """Per segment, leading topics, their top districts and their top subdistricts."""
    return ranking.top_subdistricts(counted(quarterly(spark, base), "segment", "topic", "district", "subdistrict"))


def top_addresses(spark, base):
    """Per segment and leading topic, the ten most frequent addresses."""
    return ranking.top_addresses(quarterly(spark, base))


def frequent_addresses(spark, base):
    """The ten most frequent addresses as in ``top_addresses``, for inputs whose addresses are too many to shuffle."""
    return sketches.top_addresses(quarterly(spark, base))


def top_responsibles(spark, base):
    """Current-period drill-down from leading topics to districts to organisations."""
    return ranking.top_responsibles(periodic(spark, base))


# Cross-tabs -----------------------------------------------------------------------------------

def topic_district_crosstab(spark, base):
    """Topic by district counts with row, column and grand totals."""
    return crosstab.topic_district_crosstab(counted(half_day(spark, base), "topic", "district"),
                                            Inputs(spark, base).district_dim)


def top10_with_other(spark, base):
    """Ten leading topics by district, the rest pooled as Иные, and a total row."""
    return crosstab.top10_with_other(counted(daily(spark, base), "topic", "district"), Inputs(spark, base).district_dim)


def top10_with_heating(spark, base):
    """Ten leading topics plus heating start-up, the rest as Иные, and a total row."""
    return crosstab.top10_with_heating(counted(half_day(spark, base), "topic", "district"),
                                       Inputs(spark, base).district_dim)


def subdistrict_matrix(spark, base):
    """Per territory, leading topics plus heating by subdistrict, with totals."""
    return crosstab.subdistrict_matrix(counted(half_day(spark, base), "topic", "district", "subdistrict"),
                                       Inputs(spark, base).district_dim)


def district_topic_matrix(spark, base):
    """Per segment, districts by the eight leading topics with totals."""
    return crosstab.district_topic_matrix(counted(quarterly(spark, base), "segment", "topic", "district"),
                                          Inputs(spark, base).district_dim)


# Sources --------------------------------------------------------------------------------------

def ingest_appeal_exports(spark, base):
    """Typed appeal export rows with their file position."""
    return exports.ingest_appeal_exports(Inputs(spark, base).appeals)


def ingest_heating_exports(spark, base):
    """Typed heating-feed rows below the banner rows."""
    return heating_feed(spark, base)


def merge_exports(spark, base):
    """All export rows stacked, keeping the nine analysis columns."""
    return exports.merge_exports(Inputs(spark, base).appeals)


# State, quality and review --------------------------------------------------------------------

def appeal_current_state(spark, base):
    """One current row per appeal across repeated exports."""
    return state.appeal_current_state(Inputs(spark, base).appeals)


def appeal_status_history(spark, base):
    """The statuses of every appeal across repeated exports, and how long each was reported."""
    return history.appeal_status_history(Inputs(spark, base).appeals)


def daily_exported(spark, base):
    """Appeal rows cleaned by the daily-report rules, with their export times."""
    t = Inputs(spark, base)
    return clean_appeals(t.appeals, t.address_registry, rules.DAILY, extra_columns=("exported_at",))


def open_backlog_daily(spark, base):
    """Open appeals per district at the end of every day, with those that entered and left."""
    return history.open_backlog_daily(daily_exported(spark, base), Inputs(spark, base).district_dim)


def closing_times(spark, base):
    """Share of each organisation's appeals closed within 1, 3 and 7 days."""
    return outcomes.closing_times(daily_exported(spark, base))


def returning_faults(spark, base):
    """Closed appeals per organisation and topic, and how many were followed by a new one at the same address."""
    last_export = Inputs(spark, base).appeals.agg(F.max("exported_at")).scalar()
    return outcomes.returning_faults(daily_exported(spark, base), last_export)


def shift_restatements(spark, base):
    """Appeals that each shift report knew, and those exported only later."""
    t = Inputs(spark, base)
    return history.shift_restatements(clean_appeals(t.appeals, t.address_registry, rules.HALF_DAY, extra_columns=("exported_at",)))


def surge_alerts(spark, base):
    """Days on which a topic brought a subdistrict far more appeals than the four weeks before."""
    return quality.surge_alerts(half_day(spark, base))


def geography_conflicts(spark, base):
    """Subdistricts whose appeals carry another district than the gazetteer gives them."""
    t = Inputs(spark, base)
    return quality.geography_conflicts(periodic(spark, base), t.gazetteer, t.district_dim)


def two_feed_duplicates(spark, base):
    """Heating-feed tickets that the primary export seems to hold too."""
    return quality.two_feed_duplicates(half_day(spark, base), heating_feed(spark, base))


def two_feed_digest(spark, base):
    """Leading topics and the heating feed by territory, and by subdistrict within each territory."""
    return crosstab.two_feed_digest(counted(periodic(spark, base), "topic", "district", "subdistrict"), heating_feed(spark, base),
                                    Inputs(spark, base).district_dim)


def address_incidents(spark, base):
    """Appeals on one topic at one address grouped into incidents."""
    return incidents.address_incidents(periodic(spark, base))


def heating_feed_coverage(spark, base):
    """Heating-feed rows against heating rows of the primary export, per territory and morning."""
    return quality.heating_feed_coverage(half_day(spark, base), heating_feed(spark, base),
                                         Inputs(spark, base).district_dim)


def report_totals_consistency(spark, base):
    """Every printed total of the report tables with the sum of its cells.

    The rows are counted once for each set of cleaning rules; all tables are made from these four count tables.
    """
    dim, feed, check = Inputs(spark, base).district_dim, heating_feed(spark, base), totals.labelled
    shift = counted(half_day(spark, base), "topic", "district", "subdistrict")
    weekly = counted(periodic(spark, base), "day", "topic", "district", "object_type")
    day = counted(daily(spark, base), "topic", "district")
    quarter = counted(quarterly(spark, base), "segment", "topic", "district")
    tables = [check(crosstab.top10_with_heating(shift, dim), "half_day", "district"),
              check(crosstab.two_feed_topic_table(weekly, feed, dim), "two_feed", "district"),
              check(crosstab.top10_with_other(day, dim), "daily", "district"),
              check(crosstab.subdistrict_matrix(shift, dim), "digest", "subdistrict", F.col("district")),
              check(crosstab.period_topic_table(weekly, periods.split_periods(weekly), dim), "weekly", "district"),
              check(crosstab.period_topic_table(weekly, periods.split_periods_at(weekly), dim), "monthly", "district"),
              check(crosstab.district_topic_matrix(quarter, dim).where(F.col("topic").isNotNull()), "quarterly", "district",
                    F.col("segment")),
              check(topics.topic_district_profile(weekly, dim), "yearly", "district")]
    return totals.totals_against_cells(exports.union_feeds(*tables))


def created_at_parse_alerts(spark, base):
    """Rows whose creation time is missing or unreadable."""
    return quality.created_at_parse_alerts(Inputs(spark, base).appeals)


def subdistrict_coverage_alerts(spark, base):
    """Territories whose leading-topic rows cover too few or too many subdistricts."""
    counts = counted(half_day(spark, base), "is_heating", "topic", "district", "subdistrict")
    return quality.subdistrict_coverage_alerts(counts, Inputs(spark, base).district_dim)


def organisation_labels(spark, base):
    """Short display labels of the organisations."""
    return review.organisation_labels(Inputs(spark, base).appeals)


def address_review(spark, base):
    """Review-street addresses not yet in the address registry."""
    t = Inputs(spark, base)
    return review.address_review(t.appeals, t.address_registry)


def merge_address_registry(spark, base):
    """The address registry with approved addresses merged in."""
    t = Inputs(spark, base)
    return review.merge_address_registry(t.address_registry, t.registry_approvals)


def stratified_holdout(spark, base):
    """Every row with its exact-size seeded hold-out flag."""
    t = Inputs(spark, base)
    return sampling.stratified_holdout(t.appeals, t.holdout_fractions)


# Imputation -----------------------------------------------------------------------------------

def recode_topics(spark, base):
    """Each row's topic code recoded from its reason by the topic map."""
    t = Inputs(spark, base)
    return resolve.recode_topics(t.appeals, t.topic_map)


def impute_by_subdistrict(spark, base):
    """Missing districts filled from the gazetteer by subdistrict."""
    t = Inputs(spark, base)
    return resolve.impute_by_subdistrict(t.appeals, t.gazetteer)


def impute_by_tokens(spark, base):
    """Missing districts filled from subdistrict names found in organisation names."""
    t = Inputs(spark, base)
    return resolve.impute_by_tokens(t.appeals, t.gazetteer, t.lemmas)


def impute_by_phrase(spark, base):
    """Missing districts filled from district phrases in organisation names."""
    return resolve.impute_by_phrase(Inputs(spark, base).appeals)


def impute_by_ticket(spark, base):
    """Missing districts filled from ticket lookups."""
    t = Inputs(spark, base)
    return resolve.impute_by_ticket(t.appeals, t.ticket_lookup)


def resolve_districts(spark, base):
    """Missing districts filled by the whole imputation cascade, with the step that filled them."""
    t = Inputs(spark, base)
    return resolve.resolve_districts(t.appeals, t.gazetteer, t.lemmas, t.ticket_lookup)


# Worklists, slices and shifts -----------------------------------------------------------------

def district_worklist(spark, base):
    """Detail rows of the city-wide leading topics, with blank note columns."""
    return worklist.district_worklist(half_day(spark, base))


def write_district_extracts(spark, base, summer: bool = False):
    """Rows of the per-territory extracts (write them with ``sinks.write_district_extracts``)."""
    return worklist.district_extracts(worklist.district_worklist(half_day(spark, base)), heating_feed(spark, base),
                                      Inputs(spark, base).district_dim, summer)


def write_period_slices(spark, base):
    """Rows of the period slices; empty when fewer than two dates remain (nothing is written then)."""
    return sinks.period_slices(periodic(spark, base))


def shift_counts(spark, base):
    """Per-shift district counts with the previous shift's count."""
    return shifts.shift_counts(half_day(spark, base), Inputs(spark, base).district_dim)


def stream_shift_counts(spark, base):
    """Batch equivalent of the shift-count stream: rows beyond the lateness bound are dropped."""
    t = Inputs(spark, base)
    clean = clean_appeals(t.appeals, t.address_registry, rules.HALF_DAY, extra_columns=("exported_at",))
    return shifts.shift_counts_on_time(clean)


# Reports --------------------------------------------------------------------------------------

def daily_report(spark, base):
    """Display cells of the daily report."""
    t = Inputs(spark, base)
    return reports.report_cells(reports.daily_report(t.appeals, t.address_registry, t.district_dim, t.baselines))


def half_day_report(spark, base):
    """Display cells of the shift report with heating split from the primary feed."""
    t = Inputs(spark, base)
    return reports.report_cells(reports.half_day_report(t.appeals, t.address_registry, t.district_dim, t.baselines,
                                                        heating_feed(spark, base)))


def two_feed_report(spark, base):
    """Display cells of the shift report with a separate heating feed."""
    t = Inputs(spark, base)
    return reports.report_cells(reports.two_feed_report(t.appeals, heating_feed(spark, base), t.address_registry,
                                                        t.district_dim, t.baselines))


def district_digest(spark, base):
    """Display cells of the city digest."""
    t = Inputs(spark, base)
    counts = counted(half_day(spark, base), *reports.HALF_DAY_GRAIN)
    return reports.report_cells(reports.district_digest(counts, heating_feed(spark, base), t.district_dim))


def weekly_report(spark, base):
    """Display cells of the weekly report."""
    t = Inputs(spark, base)
    return reports.report_cells(reports.weekly_report(t.appeals, t.address_registry, t.district_dim,
                                                      t.subdistrict_population), zero_up=True)


def period_topic_table(spark, base):
    """The current period's ten leading topics by district, with the leading districts of the top three."""
    t = Inputs(spark, base)
    counts = counted(periodic(spark, base), "day", "topic", "district")
    return crosstab.period_topic_table(counts, periods.split_periods(counts), t.district_dim)


def two_feed_topic_table(spark, base):
    """Ten leading primary topics and the heating feed's row, by district."""
    return crosstab.two_feed_topic_table(counted(periodic(spark, base), "topic", "district"),
                                         heating_feed(spark, base), Inputs(spark, base).district_dim)


def monthly_report(spark, base, first_days: int = 30):
    """Display cells of the monthly report (the first ``first_days`` dates form the previous period)."""
    t = Inputs(spark, base)
    return reports.report_cells(reports.monthly_report(t.appeals, t.address_registry, t.district_dim,
                                                       t.subdistrict_population, first_days), zero_up=True)


def quarterly_report(spark, base):
    """Display cells of the quarterly report."""
    t = Inputs(spark, base)
    return reports.report_cells(reports.quarterly_report(t.appeals, t.address_registry, t.district_dim,
                                                         t.subdistrict_population), zero_up=True)


def yearly_report(spark, base):
    """Display cells of the yearly report."""
    t = Inputs(spark, base)
    return reports.report_cells(reports.yearly_report(t.appeals, t.address_registry, t.district_dim), rate_places=3)


def report_cells(spark, base):
    """Display cells of the district summary and headline (cleaning without an address registry)."""
    t = Inputs(spark, base)
    clean = clean_appeals(t.appeals, None, rules.PERIODIC)
    return reports.report_cells({"summary": summary.district_summary(clean, t.district_dim),
                                 "headline": summary.headline_change(clean)})


def write_report_tables(spark, base, report_date: str | None = None):
    """Rows of an export-review report as saved by ``sinks.write_report_tables``, tagged with kind and date."""
    appeals = Inputs(spark, base).appeals
    tables = {"organisation_labels": organisation_labels(spark, base),
              "created_at_alerts": quality.created_at_parse_alerts(appeals).groupBy("export_file").agg(
                  F.count(F.lit(1)).alias("n")),
              "current_status": state.appeal_current_state(appeals).groupBy("status").agg(
                  F.count(F.lit(1)).alias("n"))}
    date = F.lit(report_date).cast("date") if report_date else appeals.agg(F.max("exported_at")).scalar().cast("date")
    return reports.report_cells(tables).withColumn("report", F.lit("export_review")).withColumn("report_date", date)


# Alerts of the rule tables --------------------------------------------------------------------

def unmapped_reasons(spark, base):
    """Reasons of the appeals that the topic map does not cover, with their row counts."""
    t = Inputs(spark, base)
    return resolve.unmapped_reasons(t.appeals, t.topic_map)


def district_resolution_summary(spark, base):
    """How many rows each step of the district cascade filled, and how many stay unresolved."""
    resolved = resolve_districts(spark, base)
    return (resolved.withColumn("step", F.coalesce("resolved_by", F.when(
        resolve.is_unresolved("district"), F.lit("unresolved")).otherwise(F.lit("given"))))
            .groupBy("step").agg(F.count(F.lit(1)).alias("n")))
