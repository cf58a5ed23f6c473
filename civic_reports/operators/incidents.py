"""Incidents: appeals about one fault, told by topic, address and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_reports.functions.columns import col, strip_ws

INCIDENT_GAP_HOURS = 168


def address_key(address: Column | str) -> Column:
    """An address without regard to case and outer white space; null when it is blank."""
    return F.nullif(strip_ws(F.lower(col(address))), F.lit(""))


def address_incidents(clean: DataFrame, gap_hours: int = INCIDENT_GAP_HOURS) -> DataFrame:
    """Appeals on one topic at one address, grouped into incidents.

    An appeal made more than ``gap_hours`` after the one before it starts a new incident; exactly that long
    still belongs, which is why the session's gap, whose end Spark leaves out, is a microsecond longer.
    ``n_appeals`` counts an appeal that was exported again once, ``n_rows`` all its rows.
    """
    rows = clean.select(address_key("address").alias("address"), "topic", "created_at", "appeal_id").where(
        F.col("created_at").isNotNull() & F.col("address").isNotNull())
    session = F.session_window("created_at", f"{gap_hours} hours 1 microsecond")
    return rows.groupBy("address", "topic", session).agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"),
        F.count_distinct("appeal_id").alias("n_appeals"), F.count(F.lit(1)).alias("n_rows")).drop("session_window")
