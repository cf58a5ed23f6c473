"""Column functions on hand-written values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civic_reports.functions import columns as C


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr("v").alias("r")).first()["r"]


def test_parse_created_accepts_unpadded_fields(spark):
    assert one(spark, C.parse_created, "5.9.2025, 7:3:0") == dt.datetime(2025, 9, 5, 7, 3, 0)
    assert one(spark, C.parse_created, "15.09.2025, 07:03:00") == dt.datetime(2025, 9, 15, 7, 3, 0)


def test_parse_created_rejects_bad_text(spark):
    for bad in ["31.02.2025, 07:03:00", "01.10.2024, 24:00:00", " 01.10.2024, 02:07:58", "01.10.2024, 02:07:58 ",
                "01.10.24, 02:07:58", "1.1.2025, 0:0:60", "", None]:
        assert one(spark, C.parse_created, bad) is None, bad


def test_strip_ws_removes_unicode_space(spark):
    assert one(spark, C.strip_ws, "  ЦАО\t") == "ЦАО"
    assert one(spark, C.strip_ws, None) is None


def test_first_part(spark):
    assert one(spark, C.first_part, "Внуково, Солнцево") == "Внуково"
    assert one(spark, C.first_part, " Арбат ") == "Арбат"


def test_format_count_and_decimal(spark):
    assert one(spark, C.format_count, 1234567, "v long") == "1 234 567"
    assert one(spark, lambda c: C.format_decimal(c, 2), 0.125, "v double") == "0,12"
    assert one(spark, lambda c: C.format_decimal(c, 2), 2.675, "v double") == "2,67"


def test_headline_percent_change(spark):
    df = spark.createDataFrame([(1000, 1001), (1000, 999), (1000, 1125), (1000, 1000), (0, 5)], "p long, c long")
    got = [r[0] for r in df.select(C.headline_percent_change("p", "c")).collect()]
    assert got == [1, -1, 12, 0, None]


def test_whole_percent_change_is_half_even(spark):
    df = spark.createDataFrame([(200, 205), (200, 203), (0, 1)], "p long, c long")
    assert [r[0] for r in df.select(C.whole_percent_change("p", "c")).collect()] == [2, 2, None]


def test_short_org_name(spark):
    assert one(spark, C.short_org_name, "ГБУ «СЕРВИС РАЙОНА НОВО-ПЕРЕДЕЛКИНО»") == "Сервис района Ново-переделкино"
    assert one(spark, C.short_org_name, "Управа") is None
    assert one(spark, C.short_org_name, None) is None


def test_serial_day_round_trip(spark):
    d = dt.date(2025, 9, 15)
    assert one(spark, C.serial_day, d, "v date") == 45915
    assert one(spark, C.from_serial_day, 45915, "v long") == d


def test_shift_start_half_open(spark):
    rows = [("2025-01-01 07:59:59",), ("2025-01-01 08:00:00",), ("2025-01-01 17:00:00",)]
    df = spark.createDataFrame(rows, "s string").select(C.shift_start(F.col("s").cast("timestamp")).alias("x"))
    got = [r["x"] for r in df.collect()]
    assert got == [dt.datetime(2024, 12, 31, 17), dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 1, 17)]


def test_period_labels(spark):
    got = one(spark, C.period_labels, dt.date(2025, 1, 15), "v date")
    assert got["whole"] == "01.01.2025 - 14.01.2025"
    assert got["current"] == "07.01.2025 - 14.01.2025"


def test_report_cells_display_text(spark):
    from civic_reports.plans.reports import report_cells
    summary = spark.createDataFrame([("ЦАО", 1234567, 12.345, 100.0, -3)],
                                    "district string, curr long, rate double, share double, change_pct long")
    cells = {r.col_key: r.text for r in report_cells({"summary": summary}).collect()}
    assert cells == {"curr": "1 234 567", "rate": "12,35", "share": "100%", "change_pct": "↘-3%"}


def test_exact_halves_round_to_even(spark):
    df = spark.createDataFrame([(40, 63), (40, 61)], "p long, c long")
    assert [r[0] for r in df.select(C.whole_percent_change("p", "c")).collect()] == [58, 52]
