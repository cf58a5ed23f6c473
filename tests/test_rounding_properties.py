"""Rounding and percent-change rules against plain Python on generated values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from civic_reports.functions import columns as C

pairs = st.lists(st.tuples(st.integers(0, 5000), st.integers(0, 5000)), min_size=1, max_size=200)


def python_headline(prev: int, curr: int):
    if prev == 0:
        return None
    if curr == prev:
        return 0
    r = round((curr - prev) * 100 / prev)
    if r == 0:
        return 1 if curr > prev else -1
    return r


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_percent_changes_match_python(spark, values):
    df = spark.createDataFrame(values, "p long, c long")
    got = df.select("p", "c", C.headline_percent_change("p", "c").alias("h"),
                    C.whole_percent_change("p", "c").alias("w")).collect()
    for r in got:
        assert r.h == python_headline(r.p, r.c)
        assert r.w == (None if r.p == 0 else round((r.c - r.p) * 100 / r.p))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 100000), min_size=1, max_size=200))
def test_two_decimal_rounding_matches_pandas(spark, values):
    import pandas as pd
    xs = [v / 1000 for v in values]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(C.round_half_even("x", 2)).collect()]
    assert got == list(pd.Series(xs).round(2))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2026, 1, 1)),
                min_size=1, max_size=100))
def test_shift_start_matches_python(spark, stamps):
    from pyspark.sql import functions as F

    def python_shift(t):
        if t.hour < 8:
            d = t.date() - dt.timedelta(days=1)
            return dt.datetime(d.year, d.month, d.day, 17)
        return dt.datetime(t.year, t.month, t.day, 8 if t.hour < 17 else 17)

    stamps = [t.replace(microsecond=0) for t in stamps]
    df = spark.createDataFrame([(t,) for t in stamps], "t timestamp")
    got = [r[0] for r in df.select(C.shift_start(F.col("t"))).collect()]
    assert got == [python_shift(t) for t in stamps]
