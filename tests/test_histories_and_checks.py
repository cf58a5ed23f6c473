"""Backlog, incidents, heating-feed coverage and printed totals, on small tables and against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from builders import appeals, day, district_dim, registry
from civic_reports import rules
from civic_reports.functions.columns import shift_bounds
from civic_reports.operators import crosstab, history, incidents, quality, ranking, topics, totals
from civic_reports.operators.clean import clean_appeals
from civic_reports.plans import jobs
from civic_reports.sources.exports import ingest_heating_exports


def test_backlog_follows_moves_and_reopened_appeals(spark):
    at = lambda d, h=12: dt.datetime(2025, 1, d, h)
    export = lambda appeal, status, district, d, h=12: {
        "appeal_id": appeal, "status": status, "district": district, "exported_at": at(d, h), "export_file": f"{d}-{h}.xlsx"}
    given = appeals(spark, [export("a", "Новое", "ЦАО", 1), export("a", "Закрыто", "ЦАО", 1, 18), export("a", "В работе", "ЦАО", 2),
                            export("a", "В работе", "САО", 4), export("b", "В работе", "ЦАО", 2), export("b", "В работе", "ЦАО", 4),
                            export("c", "Закрыто", "Посёлок", 5)])
    clean = clean_appeals(given, registry(spark, []), rules.DAILY, extra_columns=("exported_at",))
    table = history.open_backlog_daily(clean, district_dim(spark))
    got = {(r.day.day, r.district): (r.open_n, r.entered_n, r.left_n) for r in table.collect()}
    assert len(got) == 5 * 14 and got[5, "Посёлок"] == (0, 0, 0)
    assert [got[d, "ЦАО"] for d in range(1, 6)] == [(0, 0, 0), (2, 2, 0), (2, 0, 0), (1, 0, 1), (1, 0, 0)]
    assert [got[d, "САО"] for d in (3, 4, 5)] == [(0, 0, 0), (1, 1, 0), (1, 0, 0)]
    assert history.open_backlog_daily(clean.limit(0), district_dim(spark)).count() == 0


def test_incidents_hold_together_for_exactly_a_week(spark):
    first = dt.datetime(2025, 3, 1, 10)
    text = lambda t: t.strftime("%d.%m.%Y, %H:%M:%S")
    week = dt.timedelta(hours=168)
    made = [("ул. А, д. 1", first), (" УЛ. А, д. 1 ", first + week), ("ул. А, д. 1", first + 2 * week + dt.timedelta(seconds=1)),
            ("  ", first), (None, first)]
    given = appeals(spark, [{"address": a, "created_at": text(t), "appeal_id": str(i)} for i, (a, t) in enumerate(made)]
                    + [{"address": made[0][0], "created_at": text(first), "appeal_id": "0", "export_file": "again.xlsx"}])
    found = incidents.address_incidents(clean_appeals(given, None, rules.PERIODIC)).orderBy("started_at").collect()
    assert [(r.address, r.started_at, r.ended_at, r.n_appeals, r.n_rows) for r in found] == [
        ("ул. а, д. 1", first, first + week, 2, 3), ("ул. а, д. 1", made[2][1], made[2][1], 1, 1)]


def test_a_missing_heating_file_shows_up(spark):
    # Made-up feed: a file for every morning from the 2nd to the 4th, each with a late ticket of an earlier day.
    ticket = lambda file, n, d, district: (file, n, day(d), district)
    feed = [ticket(f"{d + 1}.xlsx", n, made, district) for d in (1, 2, 3) for n, made, district in ((9, d, "НАО"), (10, d, None), (11, 1, "ЦАО"))]
    frame = lambda rows: ingest_heating_exports(spark.createDataFrame(rows, "export_file string, row_no long, created_at string, district string"))
    clean = clean_appeals(appeals(spark, [{"reason": rules.HEATING_REASONS[0], "created_at": day(2)}, {"created_at": day(2)}]), None, rules.HALF_DAY)

    def coverage(rows):
        return {(r.morning.day, r.district): (r.feed_n, r.primary_n, r.feed_missing)
                for r in quality.heating_feed_coverage(clean, frame(rows), district_dim(spark)).collect()}

    whole, gap = coverage(feed), coverage([t for t in feed if t[0] != "3.xlsx"])
    assert len(whole) == len(gap) == 3 * 11 and not any(missing for *_, missing in whole.values())
    assert whole[2, "ЦАО"] == (3, 0, False) and whole[3, "ЦАО"] == (0, 1, False) and whole[4, "ТиНАО"] == (1, 0, False)
    assert {d for (d, _), (*_, missing) in gap.items() if missing} == {3} and gap[3, "ЦАО"] == (0, 1, True)
    assert coverage([]) == {}


def parts_by_hand(rows, total):
    """Every plain value that a total should hold, looked at one by one."""
    plain = lambda r: not {r.topic, r.place} & set(totals.TOTAL_LABELS)
    matches = lambda r, c: getattr(total, c) in totals.TOTAL_LABELS or getattr(total, c) == getattr(r, c)
    return sum(r.value for r in rows if plain(r) and r.section == total.section and matches(r, "topic") and matches(r, "place"))


def test_totals_are_held_against_their_cells(spark, odd_dir):
    dim = jobs.Inputs(spark, odd_dir).district_dim
    matrix = totals.labelled(crosstab.subdistrict_matrix(jobs.half_day(spark, odd_dir), dim), "digest", "subdistrict", F.col("district"))
    wrong = matrix.withColumn("value", F.col("value") + F.when((F.col("row_kind") == "col_total") & (F.col("section") == "ЦАО"), 5).otherwise(0))
    rows = wrong.collect()
    checked = totals.totals_against_cells(wrong).collect()
    assert len(checked) == sum(r.row_kind != "cell" for r in rows)
    by_key = {(r.section, r.row_kind, r.topic, r.place): r for r in rows}
    for r in checked:
        assert (r.total, r.parts) == (by_key[r.section, r.row_kind, r.topic, r.place].value, parts_by_hand(rows, r)) and r.diff == r.total - r.parts
    assert {r.diff for r in checked if r.row_kind == "col_total" and r.section == "ЦАО"} == {5}


def test_every_report_is_checked_once_per_total(spark, small_dir):
    found = jobs.report_totals_consistency(spark, small_dir)
    rows = found.collect()
    assert {r.report for r in rows} == {"half_day", "two_feed", "daily", "digest", "weekly", "monthly", "quarterly", "yearly"}
    assert len({tuple(r)[:5] for r in rows}) == len(rows) and min(r.diff for r in rows) >= 0
    assert not any(r.diff for r in rows if r.row_kind in ("col_total", "total_row") or r.report == "yearly")


def test_totals_without_rows_or_statuses(spark):
    dim = district_dim(spark)
    given = appeals(spark, [{"created_at": day(d), "status": None} for d in (1, 2)])
    delta = topics.topic_status_delta(clean_appeals(given, None, rules.PERIODIC)).collect()
    assert [tuple(r) for r in delta] == [("Дороги", "total", None, 0, 0, 0, 0.0)]
    matrix = crosstab.subdistrict_matrix(clean_appeals(given, None, rules.HALF_DAY), dim)
    assert matrix.where("row_kind = 'grand_total'").count() == 11 and matrix.where("row_kind = 'row_total'").count() == 22
    empty = clean_appeals(given.limit(0), None, rules.HALF_DAY)
    table = {(r.row_kind, r.topic, r.district): r.n for r in crosstab.topic_district_crosstab(empty, dim).collect()}
    assert len(table) == 15 and set(table.values()) == {0} and ("col_total", rules.TOTAL, "ЦАО") in table
    from civic_reports.operators import summary
    assert [(r.row_kind, r.n) for r in summary.district_rates(clean_appeals(given.limit(0), None, rules.QUARTERLY), dim).collect()] == [("total", 0)]


def test_districts_in_report_order(spark):
    names = ["Посёлок", rules.TOTAL, "Иные", None, "САО", "ЦАО"]
    table = spark.createDataFrame([(n,) for n in names], "district string")
    assert [r.district for r in ranking.order_by_domain(table, district_dim(spark)).collect()] == [
        "ЦАО", "САО", "Иные", "Посёлок", None, rules.TOTAL]


def test_bounds_of_the_shift_that_a_report_covers(spark):
    dates = spark.createDataFrame([(dt.date(2025, 3, 1),)], "day date")
    morning, evening = dates.select(shift_bounds("day", True), shift_bounds("day", False)).first()
    assert tuple(morning) == (dt.datetime(2025, 2, 28, 17), dt.datetime(2025, 3, 1, 8))
    assert tuple(evening) == (dt.datetime(2025, 3, 1, 8), dt.datetime(2025, 3, 1, 17))


def two_feeds(spark, folder, seed: int = 5):
    """Heating rows of both feeds around a few addresses, read from files; all of them are made up for the test."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 10, 14)  # near the edge of a slot, so that matches lie across it
    time = lambda: rng.choice([None, *(start + dt.timedelta(hours=rng.randrange(0, 40 * 24, 6)) for _ in range(30))])
    place = lambda: rng.choice(["ул. А, д. 1", " УЛ. А, Д. 1\u00a0", "ул. Б, д. 2", " ", None])
    primary = [(place(), time(), str(rng.randrange(40)), rng.random() < 0.9) for _ in range(300)]
    feed = [("h.xlsx", n, f"T{n}", place(), time()) for n in range(8, 208)]
    spark.createDataFrame(primary, "address string, created_at timestamp, appeal_id string, is_heating boolean").write.parquet(f"{folder}/primary")
    spark.createDataFrame(feed, "export_file string, row_no long, ticket_no string, address string, created_at timestamp").write.parquet(f"{folder}/feed")
    return primary, feed, quality.two_feed_duplicates(spark.read.parquet(f"{folder}/primary"), spark.read.parquet(f"{folder}/feed"))


def test_feed_rows_find_the_nearest_appeal_and_count_all(spark, tmp_path):
    primary, feed, found = two_feeds(spark, tmp_path)
    key = lambda address: (address or "").strip().lower()
    expected = set()
    for file, n, ticket, address, at in feed:
        near = [(abs(t - at), t, a) for p, t, a, heating in primary
                if heating and at and t and key(address) and key(p) == key(address) and abs(t - at) <= dt.timedelta(hours=24)]
        _, time, appeal = min(near, default=(None, None, None))
        expected.add((file, n, ticket, appeal, time, len({a for _, _, a in near})))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(feed) and set(rows) == expected
    assert max(r[-1] for r in rows) > 3


def test_no_feed_is_sent_whole_to_every_task(spark, tmp_path, capsys):
    *_, found = two_feeds(spark, tmp_path)
    found.explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Broadcast" not in plan
