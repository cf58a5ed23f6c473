"""Address review and the address registry.

Analysts review export addresses on a few streets and approve some into the registry that
overrides geography during cleaning.  The review list and the merge are table operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.functions.columns import short_org_name
from civic_reports.operators.clean import conform, registry_keys

REGISTRY_COLUMNS = ("address", "subdistrict", "district")


def address_stem_filter(stems=rules.REVIEW_STREET_STEMS):
    """Predicate: the lower-cased address contains any stem (null never matches)."""
    low = F.lower(F.col("address"))
    cond = None
    for stem in stems:
        cond = low.contains(stem) if cond is None else (cond | low.contains(stem))
    return F.coalesce(cond, F.lit(False))


def first_per_address(df: DataFrame) -> DataFrame:
    """The first row of every distinct address in file order (smallest export_file, then row_no)."""
    first = df.groupBy("address").agg(F.min(F.struct("export_file", "row_no", "subdistrict", "district")).alias("_f"))
    return first.select("address", F.col("_f.subdistrict").alias("subdistrict"),
                        F.col("_f.district").alias("district"), F.col("_f.export_file").alias("export_file"),
                        F.col("_f.row_no").alias("row_no"))


def address_review(appeals: DataFrame, registry: DataFrame, stems=rules.REVIEW_STREET_STEMS) -> DataFrame:
    """Addresses on the review streets that are not yet in the registry (ignoring case).

    Fails when address, subdistrict or district is absent.  One row per exact address text,
    taken from its first row in file order.
    """
    rows = conform(appeals).where(address_stem_filter(stems))
    first = first_per_address(rows)
    keys = registry_keys(registry)
    return first.join(keys, F.lower(first["address"]) == keys["_registry_key"], "left_anti")


def merge_address_registry(registry: DataFrame, approvals: DataFrame) -> DataFrame:
    """The registry plus approved addresses, whole-row duplicates removed (nulls equal, case-sensitive)."""
    cols = list(REGISTRY_COLUMNS)
    return registry.select(*cols).unionByName(approvals.select(*cols)).distinct()


def organisation_labels(appeals: DataFrame) -> DataFrame:
    """Every distinct organisation with its short display label and row count.

    Counting comes first, so the label is computed once per organisation, not per row.
    """
    counts = appeals.where(F.col("responsible").isNotNull()).groupBy("responsible").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("responsible", short_org_name("responsible").alias("label"), "n")
