"""Readers, writers, the current-state table, the hold-out and address review."""

from __future__ import annotations

import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from builders import appeals, registry
from civic_reports.operators import history, review, sampling, state
from civic_reports.plans import jobs
from civic_reports.sources import exports, sinks, xlsx
from civic_reports.sources.xlsx import write_simple_xlsx

HEADERS = list(exports.HEADER_NAMES)


def test_xlsx_and_csv_exports_align_by_header(spark, scratch):
    # Made-up export rows for the test.
    x_rows = [HEADERS, ["101", "E1", "НГ", "Яма", "Дороги", "Новое", "Управа", "ул. А, д. 1", "Арбат", "ЦАО", "МКД",
                        "5.9.2025, 7:3:0"],
              ["102", None, "ЕДЦ", "Лифт", None, "Закрыто", None, "ул. Б", "Арбат", "", "Двор", "bad"]]
    with open(os.path.join(scratch, "a.xlsx"), "wb") as fh:
        fh.write(write_simple_xlsx(x_rows))
    reordered = ["Округ", "Район", "Адрес объекта", "№ в системе", "Дата создания во внешней системе"]
    with open(os.path.join(scratch, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(reordered) + "\n")
        fh.write('САО,Ховрино,"ул. В, д. 2",103,"01.10.2024, 10:00:00"\n')
    raw = exports.read_exports(spark, [os.path.join(scratch, "a.xlsx"), os.path.join(scratch, "b.csv")])
    typed = exports.ingest_appeal_exports(raw).orderBy("appeal_id").collect()
    assert [r.appeal_id for r in typed] == ["101", "102", "103"]
    assert [r.row_no for r in typed] == [2, 3, 2]
    assert typed[0].created_at == dt.datetime(2025, 9, 5, 7, 3, 0)
    assert typed[1].created_at is None and typed[1].created_text == "bad"
    assert typed[1].external_id is None and typed[1].district == ""
    assert typed[2].address == "ул. В, д. 2" and typed[2].topic_code is None


def test_other_formats_are_rejected(spark, scratch):
    with pytest.raises(exports.UnsupportedFormatError):
        exports.read_exports(spark, [os.path.join(scratch, "a.xls")])


def test_missing_required_column_fails_before_work(spark):
    df = appeals(spark, [{}]).drop("subdistrict")
    with pytest.raises(Exception):
        exports.ingest_appeal_exports(df)


def test_heating_banner_rows_and_missing_feed(spark):
    rows = [(f"h.xlsx", i, f"banner {i}" if i < 8 else f"T{i}", None, None, None, None, None, None) for i in range(1, 12)]
    raw = spark.createDataFrame(rows, "export_file string, row_no long, ticket_no string, created_at string, "
                                      "reason string, address string, subdistrict string, district string, status string")
    assert [r.row_no for r in exports.ingest_heating_exports(raw).orderBy("row_no").collect()] == [8, 9, 10, 11]
    assert exports.ingest_heating_exports(None, spark).count() == 0


def test_written_days_are_replaced_on_rerun(spark, scratch, small_dir):
    typed = jobs.ingest_appeal_exports(spark, small_dir)
    out = os.path.join(scratch, "landed")
    sinks.write_ingested(typed, out)
    sinks.write_ingested(typed, out)
    assert spark.read.parquet(out).count() == typed.count()


def test_period_slices_skip_single_day(spark, scratch):
    from builders import DEFAULTS  # one day only
    from civic_reports.operators.clean import clean_appeals
    clean = clean_appeals(appeals(spark, [{"created_at": DEFAULTS["created_at"]}]), None)
    alerts = sinks.write_period_slices(clean, os.path.join(scratch, "slices"))
    assert alerts and alerts[0]["check"] == "too_few_dates"
    assert not os.path.exists(os.path.join(scratch, "slices"))


def loaded(spark, appeals_of, order, path):
    """Status rows after loading exports in the given order."""
    for name in order:
        sinks.write_status_rows(appeals_of.where(F.col("export_file") == name), path)
    return sinks.read_status_rows(spark, path)


def rows(df):
    return sorted(map(str, df.collect()))


def test_state_and_history_do_not_depend_on_the_order_of_loading(spark, scratch):
    moment = lambda day: dt.datetime(2025, 1, day)
    exported = appeals(spark, [
        {"appeal_id": "7", "status": "Новое", "export_file": "1.xlsx", "exported_at": moment(1)},
        {"appeal_id": "8", "status": None, "export_file": "1.xlsx", "exported_at": moment(1)},
        {"appeal_id": "7", "status": "Закрыто", "export_file": "2025-01-02", "exported_at": moment(2)},
        {"appeal_id": "7", "status": "Новое", "export_file": "3.xlsx", "exported_at": moment(3)},
        {"appeal_id": "7", "status": "Новое", "export_file": "3.xlsx", "exported_at": moment(3)},
        {"appeal_id": "8", "status": None, "export_file": "3.xlsx", "exported_at": moment(3)}])
    in_order = loaded(spark, exported, ["1.xlsx", "2025-01-02", "3.xlsx"], os.path.join(scratch, "a"))
    # the export of the second day comes late, and two exports are loaded again
    late = loaded(spark, exported, ["3.xlsx", "1.xlsx", "3.xlsx", "2025-01-02", "1.xlsx"], os.path.join(scratch, "b"))
    for derive in (state.appeal_current_state, history.appeal_status_history):
        assert rows(derive(in_order)) == rows(derive(late)) == rows(derive(exported))
    spans = [tuple(r)[2:] for r in history.appeal_status_history(late).where("appeal_id = '7'").orderBy("seq").collect()]
    assert spans == [("Новое", moment(1), moment(2), 1), ("Закрыто", moment(2), moment(3), 1), ("Новое", moment(3), None, 2)]
    before = history.appeal_status_history(late.where("export_file <> '2025-01-02'")).where("appeal_id = '7'").collect()
    assert [(r.valid_from, r.valid_to, r.n_rows) for r in before] == [(moment(1), None, 3)]


def test_last_status_and_row_numbers_of_histories(spark, small_dir):
    given = jobs.Inputs(spark, small_dir).appeals
    spans = history.appeal_status_history(given)
    assert spans.agg(F.sum("n_rows")).first()[0] == given.count()
    last = spans.where(F.col("valid_to").isNull()).select("appeal_id", "status")
    assert rows(last) == rows(state.appeal_current_state(given).select("appeal_id", "status"))


def test_holdout_sizes_exact_and_seeded(spark):
    rows = [{"subdistrict": "A"}] * 5 + [{"subdistrict": "B"}] * 7 + [{"subdistrict": None}] * 3
    df = appeals(spark, rows)
    fr = spark.createDataFrame([("A", 0.5), ("B", 0.5), ("C", 0.0), ("D", 1.5), ("E", None)],
                               "subdistrict string, frac double")
    out = sampling.stratified_holdout(df, fr)
    counts = {r.subdistrict: r.n for r in out.groupBy("subdistrict").agg(F.sum(F.col("held_out").cast("int")).alias("n"))
              .collect()}
    assert counts == {"A": 2, "B": 4, None: 0}
    assert out.count() == 15
    again = sampling.stratified_holdout(df, fr)
    pick = lambda d: sorted(r.row_no for r in d.where("held_out").collect())
    assert pick(out) == pick(again)
    assert sorted(r.subject for r in sampling.invalid_fractions(fr).collect()) == ["C", "D", "E"]


def test_holdout_matches_brute_force(spark, small_dir):
    t = jobs.Inputs(spark, small_dir)
    got = sampling.stratified_holdout(t.appeals, t.holdout_fractions, slice_bits=3)
    per = got.groupBy("subdistrict").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("held_out").cast("int")).alias("k"))
    fr = {r.subdistrict: r.frac for r in t.holdout_fractions.collect()}
    for r in per.collect():
        f = fr.get(r.subdistrict)
        want = round(f * r.n) if f is not None and 0 < f <= 1 else 0
        assert r.k == want, (r.subdistrict, r.n, r.k, want)
    # The chosen rows are those with the smallest seeded hashes (unsigned order) in their stratum.
    h = F.xxhash64(F.lit(42), F.col("export_file"), F.col("row_no"))
    ranked = t.appeals.withColumn("_h", h).join(got, ["export_file", "row_no", "subdistrict"]).toPandas()
    ranked["_u"] = ranked["_h"].apply(lambda v: int(v) % (1 << 64))
    for _, g in ranked.groupby("subdistrict"):
        held, rest = g[g["held_out"]]["_u"], g[~g["held_out"]]["_u"]
        if len(held) and len(rest):
            assert held.max() < rest.min()


def test_address_review_and_registry_merge(spark):
    # Made-up addresses for the test.
    rows = [{"address": "ул. Дачная, д. 1", "export_file": "b.xlsx"}, {"address": "ул. Дачная, д. 1", "export_file": "a.xlsx"},
            {"address": "УЛ. ДАЧНАЯ, Д. 2"}, {"address": "ул. Лесная, д. 3"}, {"address": None}]
    out = review.address_review(appeals(spark, rows), registry(spark, ["ул. дачная, д. 2", None]))
    got = [(r.address, r.export_file) for r in out.collect()]
    assert got == [("ул. Дачная, д. 1", "a.xlsx")]
    reg = spark.createDataFrame([("a", "s", None), ("a", "s", None), ("A", "s", None)],
                                "address string, subdistrict string, district string")
    appr = spark.createDataFrame([("a", "s", None, dt.date(2025, 1, 1))],
                                 "address string, subdistrict string, district string, approved_on date")
    assert review.merge_address_registry(reg, appr).count() == 2


def test_approx_distinct_within_five_percent(spark, mid_dir):
    exact = {r.segment: r.n for r in jobs.distinct_addresses(spark, mid_dir).collect()}
    approx = {r.segment: r.approx_n for r in jobs.approx_distinct_addresses(spark, mid_dir).collect()}
    assert set(exact) == set(approx) == {"МКД", "other"}
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_clean_export_as_semicolon_csv_with_alert(spark, scratch, small_dir):
    df = jobs.clean_appeals_export(spark, small_dir)
    out = os.path.join(scratch, "clean_csv")
    alerts = sinks.write_clean(df, out, fmt="csv", sep=";")
    back = spark.read.option("header", True).option("sep", ";").csv(out)
    assert back.count() == df.count() and alerts == []
    assert set(back.columns) == set(df.columns)


def test_weekly_backfill_rerun_replaces_only_written_weeks(spark, scratch, small_dir):
    table = jobs.weekly_summary_backfill(spark, small_dir)
    out = os.path.join(scratch, "weekly")
    sinks.write_weekly_backfill(table, out)
    first_week = table.agg(F.min("week_start")).first()[0]
    one_week = table.where(F.col("week_start") == first_week).withColumn("curr", F.lit(-1).cast("long"))
    sinks.write_weekly_backfill(one_week, out)
    back = spark.read.parquet(out)
    assert back.count() == table.count()
    assert back.where(F.col("curr") == -1).count() == one_week.count()


def test_report_tables_rerun_same_date_replaces(spark, scratch, small_dir):
    from civic_reports.plans import reports
    t = jobs.Inputs(spark, small_dir)
    tables = reports.yearly_report(t.appeals, t.address_registry, t.district_dim)
    out = os.path.join(scratch, "reports")
    sinks.write_report_tables(tables, out, "yearly", "2025-10-01")
    sinks.write_report_tables(tables, out, "yearly", "2025-10-01")
    sinks.write_report_tables({"reason_mix": tables["reason_mix"]}, out, "yearly", "2025-10-02")
    back = spark.read.parquet(os.path.join(out, "reason_mix"))
    assert back.where(F.col("report_date") == "2025-10-01").count() == tables["reason_mix"].count()
    assert back.select("report_date").distinct().count() == 2


def test_registry_version_is_new_folder(spark, scratch, small_dir):
    merged = jobs.merge_address_registry(spark, small_dir)
    out = os.path.join(scratch, "registry")
    sinks.write_registry_version(merged, out, "2")
    with pytest.raises(Exception):
        sinks.write_registry_version(merged, out, "2")
    assert spark.read.parquet(os.path.join(out, "version=2")).count() == merged.count()


def test_heating_workbooks_skip_banner(spark, scratch):
    # Made-up heating-feed workbook: seven banner rows, a header row, then two data rows.
    banner = [["Сводка обращений"], [None], ["Дата: 01.10.2024"], [None], [None], ["Источник"], [None]]
    rows = banner + [["Округ", "Район", "Статус"], ["НАО", "Внуково", "Новая"], ["ЦАО", None, "Закрыта"]]
    path = os.path.join(scratch, "heat.xlsx")
    with open(path, "wb") as fh:
        fh.write(write_simple_xlsx(rows))
    feed = exports.read_heating_workbooks(spark, [path]).orderBy("row_no").collect()
    assert [(r.row_no, r.district, r.subdistrict, r.status) for r in feed] == [
        (9, "НАО", "Внуково", "Новая"), (10, "ЦАО", None, "Закрыта")]
    assert exports.read_heating_workbooks(spark, []).count() == 0


def test_export_folder_and_slices(spark, scratch):
    # Made-up exports for the test: one CSV with ';' and one workbook, plus a file to ignore.
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("Адрес объекта,Район,Округ,Статус во внешней системе\n")
        fh.write('"ул. А, д. 1",Арбат,ЦАО,Новое\n')
    with open(os.path.join(folder, "b.xlsx"), "wb") as fh:
        fh.write(write_simple_xlsx([["Адрес объекта", "Район", "Округ"], ["ул. Б", "Ховрино", "САО"]]))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not an export")
    merged = exports.read_export_folder(spark, folder)
    rows = sorted((r.export_file, r.address, r.status) for r in merged.collect())
    assert rows == [("a.csv", "ул. А, д. 1", "Новое"), ("b.xlsx", "ул. Б", None)]
    out = os.path.join(scratch, "by_file")
    sinks.write_slices(merged, "export_file", out)
    assert {"export_file=a.csv", "export_file=b.xlsx"} <= set(os.listdir(out))
    assert spark.read.parquet(out).count() == 2


def test_csv_names_stay_readable(spark, scratch):
    path = os.path.join(scratch, "выгрузка 1.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Округ,Район,Адрес объекта\nЦАО,Арбат,ул. А\n")  # made up for the test
    assert [r.export_file for r in exports.read_exports(spark, [path]).collect()] == ["выгрузка 1.csv"]


def test_two_exports_of_a_day_stay_side_by_side(spark, scratch):
    out = os.path.join(scratch, "landed")
    land = lambda name, rows: sinks.write_ingested(exports.ingest_appeal_exports(appeals(spark, [{"export_file": name}] * rows)), out)
    land("morning.xlsx", 2)
    land("evening.xlsx", 3)
    land("evening.xlsx", 3)
    assert {r.export_file: r["count"] for r in spark.read.parquet(out).groupBy("export_file").count().collect()} == {"morning.xlsx": 2, "evening.xlsx": 3}


def test_reruns_leave_nothing_old(spark, scratch):
    alerts = spark.createDataFrame([(1,)], "n long")
    for table in (alerts, alerts.limit(0)):
        sinks.write_report_tables({"alerts": table}, scratch, "weekly", "2025-10-01")
    assert spark.read.schema("n long").parquet(os.path.join(scratch, "alerts")).count() == 0
    rows = spark.createDataFrame([("ЦАО", "primary", 1), ("ЦАО", "heating", 2)], "district string, feed string, n long")
    out = os.path.join(scratch, "extracts")
    for extract in (rows, rows.where("feed = 'primary'")):
        sinks.write_district_extracts(extract, out)
    assert [r.feed for r in spark.read.parquet(out).collect()] == ["primary"]


def test_results_follow_changed_tables(spark, scratch, small_dir):
    import shutil
    # contents only: the given files may be read-only
    os.makedirs(os.path.join(scratch, "t"))
    for name in os.listdir(small_dir):
        shutil.copyfile(os.path.join(small_dir, name), os.path.join(scratch, "t", name))
    base = os.path.join(scratch, "t")
    before = jobs.headline_change(spark, base).first()
    kept = spark.read.parquet(f"{small_dir}/appeals.parquet").limit(500).toPandas()
    kept.to_parquet(os.path.join(base, "appeals.parquet"), coerce_timestamps="us")
    spark.catalog.refreshByPath(base)
    after = jobs.headline_change(spark, base).first()
    assert after.prev + after.curr <= 500 < before.prev + before.curr


def test_date_cells_and_long_workbooks(spark, scratch, monkeypatch):
    # Made-up workbook: creation times as date cells and as text, among it text that looks like a number of days.
    moment = dt.datetime(2025, 9, 15, 7, 3, 3)
    times = [dt.datetime(2025, 9, 15), moment, "15.09.2025, 07:03:03", "soon", None, "45915"]
    rows = [["Адрес объекта", "Район", "Округ", "Дата создания во внешней системе"]] + [["45915", "Арбат", "ЦАО", t] for t in times]
    path = os.path.join(scratch, "even dates.xlsx")
    with open(path, "wb") as fh:
        fh.write(write_simple_xlsx(rows))
    monkeypatch.setattr(exports, "WORKBOOK_BATCH", 2)
    typed = exports.ingest_appeal_exports(exports.read_exports(spark, [path])).orderBy("row_no").collect()
    assert [r.row_no for r in typed] == [2, 3, 4, 5, 6, 7]
    assert [r.created_at for r in typed] == [dt.datetime(2025, 9, 15), moment, moment, None, None, None]
    assert typed[3].created_text == "soon" and typed[5].created_text == "45915" and typed[0].address == "45915"


def test_workbooks_of_creation_times(spark, scratch):
    # Made-up creation times, to the second, across noon, midnight and the turn of a year.
    times = [dt.datetime(2024, 12, 31, 23, 59, 59) + dt.timedelta(seconds=s) for s in (0, 1, 43200, 86399, 12345678)]
    folder = os.path.join(scratch, "книги 1")
    os.makedirs(folder)
    for name in ("а б.xlsx", "b.xlsx"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(write_simple_xlsx([list(exports.CREATION_TIME_HEADERS), *([str(i), "1", t] for i, t in enumerate(times)), ["9", None, "45915"]]))
    got = exports.ingest_creation_times(spark, [folder]).orderBy("export_file", "row_no").collect()
    assert [r.export_file for r in got] == ["b.xlsx"] * 6 + ["а б.xlsx"] * 6
    assert [r.created_at for r in got] == [*times, None] * 2 and [r.day for r in got[:5]] == [t.date() for t in times]


def test_days_counted_from_1904_and_beyond_the_calendar():
    assert xlsx.time_text("0.5") == "30.12.1899, 12:00:00" and xlsx.time_text("1e12") == "1e12"
    assert xlsx.time_text("44453", xlsx.DAY_ZERO_1904) == xlsx.time_text("45915") == "15.09.2025, 00:00:00"


def test_holdout_of_repeated_and_missing_strata(spark):
    df = appeals(spark, [{"subdistrict": "A"}] * 9)
    fractions = spark.createDataFrame([("A", 0.3), ("A", 0.6), ("B", 1.0)], "subdistrict string, frac double")
    assert sampling.stratified_holdout(df, fractions).where("held_out").count() == 5
    assert sampling.stratified_holdout(df, fractions.where("subdistrict = 'B'")).where("NOT held_out").count() == 9
    assert sampling.stratified_holdout(df.limit(0), fractions).count() == 0


def test_sheets_of_other_programs():
    """Cells without places, rich text, formulas, signs written as entities and rows without numbers."""
    main = xlsx._NS["m"]
    sheet = (f'<x:worksheet xmlns:x="{main}"><x:sheetData><x:row><x:c t="inlineStr"><x:is><x:r><x:t>a &amp;</x:t></x:r>\n<x:r><x:t> b</x:t></x:r></x:is></x:c>'
             '<x:c t="str"><x:f>A1</x:f><x:v>1&lt;2</x:v></x:c><x:c t="b"><x:v>1</x:v></x:c></x:row>'
             '<x:row r="7"><x:c r="AB7" t="s"><x:v>1</x:v></x:c><x:c r="AC7"><x:v>2.50</x:v></x:c><x:c r="AD7"/><x:c r="AE7" t="inlineStr"/></x:row>'
             '<x:row/></x:sheetData></x:worksheet>')
    rows = list(xlsx._rows(io.BytesIO(sheet.encode()), ["first", "second"]))
    assert rows == [(1, {0: "a & b", 1: "1<2", 2: "TRUE"}), (7, {27: "second", 28: "2.50", 30: ""}), (8, {})]
    assert isinstance(rows[1][1][28], xlsx.Number)
