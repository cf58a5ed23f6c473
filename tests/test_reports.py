"""Report bundles, which count the rows once, against jobs that make each table from the rows."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from civic_reports import __main__ as command_line
from civic_reports import rules
from civic_reports.plans import jobs, reports
from civic_reports.tables import Inputs


def test_quarterly_tables_equal_the_single_jobs(spark, data_root):
    base = f"{data_root}/odd"
    t = Inputs(spark, base)
    tables = reports.quarterly_report(t.appeals, t.address_registry, t.district_dim, t.subdistrict_population)
    alone = {"topic_ranking": jobs.topic_ranking, "top_addresses": jobs.top_addresses, "top_subdistricts": jobs.top_subdistricts,
             "distinct_addresses": jobs.distinct_addresses, "district_topic_matrix": jobs.district_topic_matrix}
    for name, job in alone.items():
        want = job(spark, base)
        assert want.columns == tables[name].columns
        assert sorted(map(repr, tables[name].collect())) == sorted(map(repr, want.collect())), name


@pytest.mark.parametrize("date, shift, start, end", [
    (None, "08:00", dt.datetime(2025, 3, 1, 17), dt.datetime(2025, 3, 2, 8)),
    ("2025-01-01", "08:00", dt.datetime(2024, 12, 31, 17), dt.datetime(2025, 1, 1, 8)),
    ("2025-01-01", "17:00", dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 1, 17)),
])
def test_covered_shift(spark, date, shift, start, end):
    baselines = spark.createDataFrame([(dt.date(2025, 3, 2),), (dt.date(2025, 2, 1),)], "report_date date")
    assert [tuple(r) for r in reports.covered_shift(baselines, date, shift).collect()] == [(start, end)]


def test_report_of_a_date_from_the_command_line(spark, small_dir, scratch):
    """Baselines are those of the date and shift asked for, and districts are written in report order."""
    t = Inputs(spark, small_dir)
    date = t.baselines.agg({"report_date": "min"}).first()[0]
    command_line.main(["report", "daily", small_dir, scratch, "--date", str(date), "--shift", "17:00"])
    written = pd.read_parquet(f"{scratch}/summary/report=daily/report_date={date}")
    order = [r.district for r in t.district_dim.orderBy("ord").collect()]
    assert [d for d in written.district if d in order] == order and written.district.iloc[-1] == rules.TOTAL
    typed = {r.district: r.prev for r in t.baselines.where(f"report_date = '{date}' AND shift = '17:00'").collect()}
    got = dict(zip(written.district, written.prev))
    assert typed and all(got[d] == n for d, n in typed.items() if d in order and n is not None)
