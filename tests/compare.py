"""Helpers for comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("appeals", "heating_appeals", "ticket_lookup", "address_registry", "registry_approvals", "topic_map",
          "gazetteer", "lemmas", "subdistrict_population", "district_dim", "baselines", "holdout_fractions")


def duckdb_result(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if pd.isna(v):
            return None
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if not isinstance(v, (list, tuple)) and pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
                vals.append(None)
            else:
                vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df: pd.DataFrame, duck_df: pd.DataFrame, columns: list[str], show: int = 5) -> str | None:
    """None when equal as multisets; otherwise a short description of the difference."""
    a, b = rows_of(spark_df, columns), rows_of(duck_df, columns)
    if a == b:
        return None
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:show]
    only_b = list((cb - ca).elements())[:show]
    return f"spark rows {len(a)} vs sql rows {len(b)}; only spark: {only_a}; only sql: {only_b}"
