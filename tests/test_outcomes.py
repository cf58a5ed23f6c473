"""Returning faults against plain Python, and what the plans sort and send."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.operators import outcomes

CLEAN = ("appeal_id string, responsible string, topic string, address string, status string, created_at timestamp, "
         "exported_at timestamp, export_file string, row_no long")
START = dt.datetime(2025, 1, 1)
HOUR = dt.timedelta(hours=1)


def exported_rows(n: int) -> list[tuple]:
    """Made-up appeals at few places and full hours, so that times coincide; some rows come twice, some lack values."""
    draw = random.Random(7)
    rows = []
    for i in range(n):
        created = draw.choice([None, *[START + draw.randrange(200) * HOUR] * 9])
        rows.append((str(draw.randrange(n * 2 // 3)), draw.choice(["A", "B", None]), draw.choice(["x", "y", None]), draw.choice(["ул. А", " УЛ. А ", "ул. Б", " ", None]),
                     draw.choice([rules.STATUS_CLOSED, "В работе", None]), created, START + draw.randrange(200) * HOUR, f"{draw.randrange(3)}.xlsx", i))
    return rows + rows[::10]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def below_appeals(plan: str) -> list[str]:
    """The steps before rows are sent to their appeal."""
    lines = plan.splitlines()
    return lines[next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(appeal_id" in line) + 1:]


def test_returning_faults_equal_a_search_through_all_pairs(spark):
    rows, span = exported_rows(600), 30 * HOUR
    exports = defaultdict(list)
    for row in rows:
        exports[row[0]].append(row)
    appeals = []
    for appeal, found in exports.items():
        _, responsible, topic, address, *_ = max(found, key=lambda r: r[6:])
        appeals.append((appeal, responsible, topic, (address or "").strip().lower(), min((r[5] for r in found if r[5]), default=None),
                        min((r[6] for r in found if r[4] == rules.STATUS_CLOSED), default=None)))
    last, closed_n, returned_n = max(r[6] for r in rows), Counter(), Counter()
    for appeal, responsible, topic, address, _, closed in appeals:
        if responsible and topic and address and closed and closed <= last - span:
            closed_n[responsible, topic] += 1
            returned_n[responsible, topic] += any(a != appeal and (t, p) == (topic, address) and c and closed < c <= closed + span for a, _, t, p, c, _ in appeals)
    clean = spark.createDataFrame(rows, CLEAN)
    got = outcomes.returning_faults(clean, F.lit(last), 30).collect()
    assert {(r.responsible, r.topic): (r.closed_n, r.returned_n) for r in got} == {k: (n, returned_n[k]) for k, n in closed_n.items()}
    assert len(got) == 4 and 0 < sum(returned_n.values()) < sum(closed_n.values())
    assert outcomes.returning_faults(clean.limit(0), F.lit(last)).count() == 0


def test_returning_faults_sort_no_input_file_and_pass_an_address_once(spark):
    plan = plan_of(outcomes.returning_faults(spark.createDataFrame(exported_rows(10), CLEAN), F.lit(START)))
    assert not any("Sort" in line for line in below_appeals(plan))
    # a frame that begins at a later row is added up anew for every row
    frames = [part.split(")")[0] for part in plan.split("specifiedwindowframe(RangeFrame, ")[1:]]
    assert frames and all(frame.startswith("unboundedpreceding") for frame in frames)


def test_closing_times_send_no_addresses_and_topics(spark):
    plan = plan_of(outcomes.closing_times(spark.createDataFrame(exported_rows(10), CLEAN)))
    sent = below_appeals(plan)[0]
    assert "responsible" in sent and "address" not in sent and "topic" not in sent
