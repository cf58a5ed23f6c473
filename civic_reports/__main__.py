"""Command line: run one job or one report over a folder of input tables and write the result.

    python -m civic_reports job district_summary /data/tables /data/out/district_summary
    python -m civic_reports report weekly /data/tables /data/reports --date 2025-10-01
    python -m civic_reports report half_day /data/tables /data/reports --date 2025-10-01 --shift 17:00
    python -m civic_reports list
"""

from __future__ import annotations

import argparse
import inspect

from civic_reports.operators.ranking import order_by_domain
from civic_reports.plans import jobs, reports
from civic_reports.session import build_session
from civic_reports.sources import sinks
from civic_reports.tables import Inputs

HELPERS = {"periodic", "daily", "daily_exported", "half_day", "quarterly", "heating_feed", "counted"}


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in HELPERS)


def in_report_order(tables: dict, district_dim) -> dict:
    """Tables with a row for each district are sorted as the reports list districts; others stay as they are."""
    return {name: order_by_domain(df, district_dim) if "district" in df.columns and "topic" not in df.columns else df
            for name, df in tables.items()}


def report_tables(name: str, t: Inputs, first_days: int, report_date: str | None = None, shift: str = reports.MORNING) -> dict:
    """The named tables of a report. Date and shift choose the baselines of the daily and shift reports."""
    heating = jobs.exports.ingest_heating_exports(t.heating_appeals)
    if name == "daily":
        return reports.daily_report(t.appeals, t.address_registry, t.district_dim, t.baselines, report_date=report_date, shift=shift)
    if name == "half_day":
        return reports.half_day_report(t.appeals, t.address_registry, t.district_dim, t.baselines, heating, report_date, shift)
    if name == "two_feed":
        return reports.two_feed_report(t.appeals, heating, t.address_registry, t.district_dim, t.baselines, report_date=report_date, shift=shift)
    if name == "weekly":
        return reports.weekly_report(t.appeals, t.address_registry, t.district_dim, t.subdistrict_population)
    if name == "monthly":
        return reports.monthly_report(t.appeals, t.address_registry, t.district_dim, t.subdistrict_population,
                                      first_days)
    if name == "quarterly":
        return reports.quarterly_report(t.appeals, t.address_registry, t.district_dim, t.subdistrict_population)
    if name == "yearly":
        return reports.yearly_report(t.appeals, t.address_registry, t.district_dim)
    raise SystemExit(f"unknown report {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="civic_reports")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    j = sub.add_parser("job")
    j.add_argument("name")
    j.add_argument("tables")
    j.add_argument("out")
    j.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    r = sub.add_parser("report")
    r.add_argument("name", choices=["daily", "half_day", "two_feed", "weekly", "monthly", "quarterly", "yearly"])
    r.add_argument("tables")
    r.add_argument("out")
    r.add_argument("--date", required=True)
    r.add_argument("--shift", choices=["08:00", "17:00"], default=reports.MORNING)
    r.add_argument("--first-days", type=int, default=30)
    args = parser.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(job_names()))
        return
    spark = build_session()
    if args.cmd == "job":
        if args.name not in job_names():
            raise SystemExit(f"unknown job {args.name}")
        df = getattr(jobs, args.name)(spark, args.tables)
        sinks.write_clean(df, args.out, fmt=args.format)
    else:
        inputs = Inputs(spark, args.tables)
        tables = report_tables(args.name, inputs, args.first_days, args.date, args.shift)
        sinks.write_report_tables(in_report_order(tables, inputs.district_dim), args.out, args.name, args.date)


if __name__ == "__main__":
    main()
