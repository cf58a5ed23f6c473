"""Zero-filled grids over small, bounded domains.

Report tables list every district or every leading topic even when it has no rows.  The grid is
built from aggregated keys by exploding a bounded domain (13 districts, k leading topics, the
statuses seen) held as an array scalar subquery, then left-joined to the counts.  Fact rows are
never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def expand(keys: DataFrame, values: Column, alias: str) -> DataFrame:
    """Each row of ``keys`` repeated once per element of ``values`` (named ``alias``)."""
    return keys.select("*", F.explode(values).alias(alias))


def zero_fill(grid: DataFrame, counts: DataFrame, on: list[str], value_cols: list[str]) -> DataFrame:
    """Left-join counts to the grid; missing values become 0."""
    joined = grid.join(counts, on, "left")
    for c in value_cols:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return joined
