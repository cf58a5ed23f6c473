"""Distinct addresses from daily sketches against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from civic_reports.plans import jobs


@pytest.fixture(scope="module")
def addresses(spark, data_root):
    """Exact sets of addresses per segment and day."""
    exact = defaultdict(set)
    rows = jobs.quarterly(spark, f"{data_root}/sf0.01").where("day IS NOT NULL AND address IS NOT NULL").select("segment", "day", "address")
    for r in rows.toLocalIterator():
        exact[r.segment, r.day].add(r.address)
    return exact


def within(exact, segment, first, last):
    return len(set().union(*(a for (s, d), a in exact.items() if s == segment and first <= d <= last)))


def test_rolling_windows_are_close_to_exact(spark, mid_dir, addresses):
    rows = jobs.rolling_distinct_addresses(spark, mid_dir).collect()
    days = {d for _, d in addresses}
    assert len(rows) == len({tuple(r)[:3] for r in rows}) == len(days) * 2 * 3
    for r in rows:
        n = within(addresses, r.segment, r.day - dt.timedelta(days=r.window_days - 1), r.day)
        assert abs(r.approx_n - n) <= 0.05 * n


def _appeals_at(spark, addresses):
    rows = spark.createDataFrame([(a,) for a in addresses], "address string")
    return rows.selectExpr("'МКД' AS segment", "'roads' AS topic", "address", "'s' AS subdistrict", "'d' AS district")
