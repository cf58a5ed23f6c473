"""Writers for cleaned rows, period slices, district extracts, report tables and weekly backfills.

Every writer replaces only what it owns: partitioned outputs use dynamic partition overwrite,
so rerunning a report for one date, period or week rewrites that partition and nothing else,
and a job that stopped midway is repaired by rerunning it.
"""

from __future__ import annotations

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_reports.operators.periods import day_table, label_days, label_rows, period_alerts, split_periods

log = logging.getLogger(__name__)

SLICE_COLUMNS = ("export_file", "row_no", "appeal_id", "topic", "status", "district", "subdistrict", "day", "period",
                 "period_end")


class dynamic_overwrite:
    """Context manager: overwrite only the partitions being written."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self):
        self.old = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", self.old)
        return False


def collect_alerts(alerts: DataFrame) -> list[dict]:
    """Bring the alerts of a day table to the driver (there are two kinds at most) and log them."""
    rows = [r.asDict() for r in alerts.collect()]
    for r in rows:
        log.warning("alert %s", r)
    return rows


def _date_alerts(days: DataFrame) -> list[dict]:
    return collect_alerts(period_alerts(split_periods(days)))


def write_clean(df: DataFrame, path: str, fmt: str = "parquet", sep: str = ";", max_records: int = 1_000_000,
                partition_by: list[str] | None = None) -> list[dict]:
    """Write cleaned rows as Parquet or ``sep``-separated CSV; alerts when fewer than two dates remain.

    The rows are written even when the alert fires.  For Parquet the date check reads back only
    the ``day`` column of what was written, so the rows are computed once.  Returns the alerts.
    """
    has_day = "day" in df.columns
    alerts = _date_alerts(df.select("day")) if has_day and fmt == "csv" else []
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", max_records)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("sep", sep).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
        if has_day:
            alerts = _date_alerts(df.sparkSession.read.parquet(path).select("day"))
    else:
        raise ValueError(f"unsupported output format {fmt}")
    return alerts


def period_slices(clean: DataFrame) -> DataFrame:
    """Rows with a day, labelled with their period and period end; none when there are fewer than two dates."""
    days = day_table(clean)
    return label_rows(clean, days=days).where(days.agg(F.count(F.lit(1))).scalar() >= 2).select(*SLICE_COLUMNS)


def write_period_slices(clean: DataFrame, path: str) -> list[dict]:
    """Write previous- and current-period rows as one folder per period, replacing earlier writes of
    the same period.  With fewer than two dates nothing is written and the alert is returned."""
    days = day_table(clean)
    alerts = collect_alerts(period_alerts(label_days(days)))
    if alerts:
        return alerts
    out = label_rows(clean, days=days).select(*SLICE_COLUMNS)
    with dynamic_overwrite(out.sparkSession):
        out.write.mode("overwrite").partitionBy("period").parquet(path)
    return []


def write_slices(df: DataFrame, by: str, path: str) -> None:
    """One folder per value of ``by`` (for example primary and heating rows); a rerun replaces those folders."""
    with dynamic_overwrite(df.sparkSession):
        df.write.mode("overwrite").partitionBy(by).parquet(path)


def write_district_extracts(extracts: DataFrame, path: str, max_records: int = 1_000_000) -> None:
    """One folder per district and feed under ``path``, in place of the extracts written there before.

    A feed that is left out, such as heating in summer, leaves no old folder behind.  Rows are not
    repartitioned by district (a busy district would land in one task); each task writes its share
    of every folder, in files of at most ``max_records`` rows.
    """
    (extracts.write.mode("overwrite").option("maxRecordsPerFile", max_records)
     .option("partitionOverwriteMode", "static").partitionBy("district", "feed").parquet(path))


def write_report_tables(tables: dict[str, DataFrame], path: str, report: str, report_date: str) -> None:
    """Save each named result table under ``{path}/{table}/report=..../report_date=....``.

    A rerun of the same report and date replaces its partitions, also when a table has become empty,
    and leaves other dates alone.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}/report={quote(report)}/report_date={quote(report_date)}")


def write_weekly_backfill(backfill: DataFrame, path: str) -> None:
    """One partition per week; rerunning a week replaces only that week."""
    with dynamic_overwrite(backfill.sparkSession):
        backfill.write.mode("overwrite").partitionBy("week_start").parquet(path)


def write_ingested(typed: DataFrame, path: str, max_records: int = 1_000_000) -> None:
    """Land typed export rows by day and export file.

    Exports share days, so a rerun of an export replaces its own rows and leaves those of others.
    """
    with dynamic_overwrite(typed.sparkSession):
        typed.write.mode("overwrite").option("maxRecordsPerFile", max_records).partitionBy("day", "export_file").parquet(path)


STATUS_ROW_SCHEMA = "appeal_id string, status string, row_no long, exported_at timestamp, export_file string"


def write_status_rows(appeals: DataFrame, path: str) -> None:
    """Keep the status that each row of new exports reports, one folder per export.

    Exports can be loaded in any order, and a rerun of an export replaces its own rows only.  The current
    state and the status history of all appeals are read from these rows, without the exports themselves.
    """
    with dynamic_overwrite(appeals.sparkSession):
        (appeals.select("appeal_id", "status", "row_no", "exported_at", "export_file")
         .write.mode("overwrite").partitionBy("export_file").parquet(path))


def read_status_rows(spark: SparkSession, path: str) -> DataFrame:
    """The status rows of all exports loaded so far."""
    return spark.read.schema(STATUS_ROW_SCHEMA).parquet(path)


def write_heating(typed: DataFrame, path: str) -> None:
    """Write the typed heating-feed rows, replacing the export files they come from."""
    with dynamic_overwrite(typed.sparkSession):
        typed.write.mode("overwrite").partitionBy("export_file").parquet(path)


def write_registry_version(registry: DataFrame, path: str, version: str) -> None:
    """Write a merged address registry as a new version folder."""
    registry.write.mode("errorifexists").parquet(f"{path}/version={version}")
