"""Laws the results must keep on the real tables: lookups keep the row count, margins equal their
cells, top-N plus Иные equals the total, periods partition the rows, and results do not depend on
how many shuffle partitions Spark uses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.plans import jobs
from civic_reports.tables import read_table


@pytest.mark.parametrize("name", ["recode_topics", "impute_by_subdistrict", "impute_by_tokens", "impute_by_phrase",
                                  "impute_by_ticket", "resolve_districts", "stratified_holdout"])
def test_lookups_keep_every_row_once(spark, odd_dir, name):
    appeals = read_table(spark, odd_dir, "appeals")
    out = getattr(jobs, name)(spark, odd_dir)
    assert out.count() == appeals.count()
    assert out.select("export_file", "row_no").distinct().count() == appeals.select("export_file", "row_no").distinct().count()


def test_crosstab_margins_equal_cells(spark, odd_dir):
    t = jobs.topic_district_crosstab(spark, odd_dir).toPandas()
    cells = t[t.row_kind == "cell"]
    rows = t[t.row_kind == "row_total"].set_index("topic")["n"]
    cols = t[t.row_kind == "col_total"].set_index("district")["n"]
    assert (cells.groupby("topic")["n"].sum() == rows.loc[cells.groupby("topic")["n"].sum().index]).all()
    assert (cells.groupby("district")["n"].sum() == cols.loc[cells.groupby("district")["n"].sum().index]).all()
    assert t[t.row_kind == "grand_total"]["n"].iloc[0] == cells["n"].sum() == jobs.clean_appeals_half_day(
        spark, odd_dir).where(F.col("topic").isNotNull()).count()


@pytest.mark.parametrize("name", ["top10_with_other", "top10_with_heating"])
def test_top_rows_plus_other_equal_total(spark, odd_dir, name):
    t = getattr(jobs, name)(spark, odd_dir).toPandas()
    body = t[t.row_kind != "total"].groupby("district")["n"].sum()
    total = t[t.row_kind == "total"].set_index("district")["n"]
    assert (body == total.loc[body.index]).all()


def test_periods_partition_rows(spark, odd_dir):
    clean = jobs.clean_appeals_periodic(spark, odd_dir)
    days = jobs.split_periods(spark, odd_dir)
    assert days.agg(F.sum("n_rows")).first()[0] == clean.where(F.col("day").isNotNull()).count()
    s = {r.district: r for r in jobs.district_summary(spark, odd_dir).collect()}
    assert s[rules.TOTAL].prev + s[rules.TOTAL].curr == clean.where(F.col("day").isNotNull()).count()
    prev_days = days.where(F.col("period") == "prev").count()
    assert prev_days == days.count() // 2


@pytest.mark.parametrize("name", ["district_summary", "top_responsibles", "subdistrict_matrix", "stratified_holdout"])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, name):
    def rows():
        return sorted(map(tuple, getattr(jobs, name)(spark, odd_dir).collect()), key=repr)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows()
        spark.catalog.clearCache()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.catalog.clearCache()
    assert one == seven


def test_count_tables_give_the_same_results_as_rows(spark, odd_dir):
    """Operators fed a count table (rows grouped with a weight) return what they return for the rows."""
    from civic_reports.operators import crosstab, ranking, status, summary, topics
    from civic_reports.operators.periods import count_table

    t = {n: read_table(spark, odd_dir, n) for n in ("district_dim", "baselines", "subdistrict_population")}
    daily = jobs.clean_appeals_daily(spark, odd_dir)
    quarterly = jobs.clean_appeals_quarterly(spark, odd_dir)
    periodic = jobs.clean_appeals_periodic(spark, odd_dir)
    heating = jobs.ingest_heating_exports(spark, odd_dir)
    cases = [
        (lambda d: summary.district_summary_baseline(d, t["district_dim"], t["baselines"]), daily,
         ["district", "topic", "status"]),
        (lambda d: crosstab.top10_with_other(d, t["district_dim"]), daily, ["district", "topic"]),
        (lambda d: ranking.leading_topic_districts(d, t["district_dim"]), daily, ["district", "topic"]),
        (lambda d: status.status_totals(d), daily, ["status"]),
        (lambda d: status.reconcile_status(d, heating), daily, ["status"]),
        (lambda d: summary.two_feed_district_counts(d, heating, t["district_dim"]), daily, ["district"]),
        (lambda d: summary.district_rates(d, t["district_dim"]), quarterly, ["district"]),
        (lambda d: topics.topic_by_segment(d), quarterly, ["segment", "topic"]),
        (lambda d: ranking.top_addresses(d), quarterly, ["segment", "topic", "address", "subdistrict", "district"]),
        (lambda d: topics.distinct_addresses(d), quarterly, ["segment", "address"]),
        (lambda d: crosstab.district_topic_matrix(d, t["district_dim"]), quarterly, ["segment", "district", "topic"]),
        (lambda d: topics.frequency(d), periodic, ["district", "topic", "subdistrict"]),
        (lambda d: topics.reason_mix(d), periodic, ["topic", "reason", "object_type"]),
        (lambda d: summary.weekly_summary_backfill(d, t["district_dim"]), periodic, ["day", "district"]),
        (lambda d: topics.topic_kpis(d), periodic, ["day", "topic", "status"]),
        (lambda d: ranking.topic_peak_day(d), periodic, ["day", "topic"]),
    ]
    for op, rows, grain in cases:
        want = sorted(map(tuple, op(rows).collect()), key=repr)
        got = sorted(map(tuple, op(count_table(rows, grain)).collect()), key=repr)
        spark.catalog.clearCache()
        assert got == want, grain
