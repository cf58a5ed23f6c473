"""The shift-count stream against its batch equivalent, and restart from a checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.operators.clean import clean_appeals
from civic_reports.streaming import shifts
from civic_reports.tables import read_table


def test_stream_matches_batch_and_resumes(spark, scratch, small_dir):
    appeals = read_table(spark, small_dir, "appeals")
    registry = read_table(spark, small_dir, "address_registry")
    src = os.path.join(scratch, "incoming")
    # Land the exports one file per folder write, in export order.
    files = [r.export_file for r in appeals.groupBy("export_file").agg(F.min("exported_at").alias("t"))
             .orderBy("t").collect()]
    half = len(files) // 2
    appeals.where(F.col("export_file").isin(files[:half])).coalesce(1).write.mode("append").parquet(src)
    sink, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    shifts.stream_shift_counts(spark, src, registry, sink, ckpt, files_per_batch=50).awaitTermination()
    appeals.where(F.col("export_file").isin(files[half:])).coalesce(1).write.mode("append").parquet(src)
    shifts.stream_shift_counts(spark, src, registry, sink, ckpt, files_per_batch=50).awaitTermination()
    got = shifts.read_shift_counts(spark, sink)
    clean = clean_appeals(appeals, registry, rules.HALF_DAY, extra_columns=("exported_at",))
    # With a lateness bound longer than the data's span nothing is dropped in either path.
    want = shifts.shift_counts_on_time(clean, lateness_days=3650)
    rows = lambda d: sorted((r.shift_start, r.district, r.n) for r in d.collect())
    assert rows(got) == rows(want)


def test_lateness_drops_old_rows(spark):
    import datetime as dt
    from builders import appeals, day
    rows = [{"created_at": day(1, 3), "exported_at": dt.datetime(2025, 3, 1, 12)},
            {"created_at": day(10, 1), "exported_at": dt.datetime(2025, 3, 2, 12)},
            {"created_at": day(20, 2), "exported_at": dt.datetime(2025, 3, 2, 13)}]
    clean = clean_appeals(appeals(spark, rows), None, rules.HALF_DAY, extra_columns=("exported_at",))
    kept = shifts.not_too_late(clean).collect()
    assert sorted(r.created_at.month for r in kept) == [2, 3]


def test_replayed_batch_and_late_row(spark, scratch):
    import datetime as dt
    from builders import appeals, day
    first = appeals(spark, [{"created_at": "31.03.2025, 12:00:00", "exported_at": dt.datetime(2025, 3, 31, 17)}])
    second = appeals(spark, [{"created_at": "01.03.2025, 10:00:00", "exported_at": dt.datetime(2025, 4, 1, 8)},
                             {"created_at": "02.03.2025, 10:00:00", "exported_at": dt.datetime(2025, 4, 1, 8)}])
    sink = os.path.join(scratch, "counts")
    for batch, number in ((first, 0), (second, 1), (second, 1)):  # the last batch is counted again, as after a stop
        shifts.count_batch(batch, number, None, sink)
    got = sorted((r.shift_start, r.n) for r in shifts.read_shift_counts(spark, sink).collect())
    assert got == [(dt.datetime(2025, 3, 2, 8), 1), (dt.datetime(2025, 3, 31, 8), 1)]
