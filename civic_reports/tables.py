"""Reading the input tables.

Every table is one Parquet dataset under a base folder: ``{base}/{name}.parquet``.  Readers take
the folder as an argument; nothing here knows where data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACT_TABLES = ("appeals", "heating_appeals", "ticket_lookup")
RULE_TABLES = ("address_registry", "registry_approvals", "topic_map", "gazetteer", "lemmas",
               "subdistrict_population", "district_dim", "baselines", "holdout_fractions")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load table ``name`` from folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy access to the tables of one folder, e.g. ``Inputs(spark, base).appeals``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in FACT_TABLES or name in RULE_TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
