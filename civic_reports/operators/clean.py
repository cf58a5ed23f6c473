"""Rule-based cleaning of appeal export rows.

``clean_appeals`` is one narrow chain of projections and filters plus a lookup join against the
(small, fixed) address registry, so the fact rows are never shuffled.  Later steps overwrite
earlier ones: a subdistrict rule beats the organisation rule, which beats the registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.functions.columns import first_part, parse_created, segment_of, strip_ws

REQUIRED_COLUMNS = ("address", "subdistrict", "district")

CLEAN_COLUMNS = ("export_file", "row_no", "appeal_id", "reason", "topic", "status", "responsible", "address",
                 "subdistrict", "district", "object_type", "created_at", "day")


class MissingColumnsError(ValueError):
    """Raised when an export lacks a column the reports need."""


def conform(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail before any work when a required column is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"required columns missing from the export: {', '.join(missing)}")
    return df


def _replace(c: Column, mapping: dict) -> Column:
    """Exact-text replacement of the keys of ``mapping``; other values pass through."""
    out = c
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(c == F.lit(src), F.lit(dst)) if expr is None else expr.when(c == F.lit(src), F.lit(dst)))
    return expr.otherwise(out) if expr is not None else out


def registry_keys(registry: DataFrame) -> DataFrame:
    """Distinct lower-cased non-null registry addresses (the override keys)."""
    return registry.where(F.col("address").isNotNull()).select(F.lower("address").alias("_registry_key")).distinct()


def _registry_hit(df: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Add ``_hit``: the non-null address is in the registry, ignoring case; the join never multiplies rows."""
    if registry is None:
        return df.withColumn("_hit", F.lit(False))
    keys = registry_keys(registry)
    joined = df.join(keys, F.lower(df["address"]) == keys["_registry_key"], "left")
    return joined.withColumn("_hit", F.col("_registry_key").isNotNull()).drop("_registry_key")


def clean_appeals(appeals: DataFrame, registry: DataFrame | None, profile: rules.Profile = rules.PERIODIC,
                  keep_columns: tuple | None = None, extra_columns: tuple = ()) -> DataFrame:
    """Apply one report family's cleaning rules to raw appeal rows.

    Order: registry override, roads agency, unknown district, topic (with heating recoding in the
    shift profile), row filters, status mapping, district aliases, subdistrict rules, first
    subdistrict, blank-district filter, time parsing.  The quarterly profile trims and filters the
    district straight after the topic step.  Repeated rows stay.  ``extra_columns`` are passed
    through unchanged (for example ``exported_at``).

    The steps are written as two flat projections, so that each value is computed once per row.
    """
    df = _registry_hit(conform(appeals), registry)
    hit = F.col("_hit")
    d = F.col("district")
    # Registry, roads agency and unknown-district rules, in that order of precedence (last wins).
    district = (F.when(F.col("responsible").isin(*profile.agency_spellings), F.lit(rules.ROADS_AGENCY_DISTRICT))
                .when(hit, F.lit(rules.REGISTRY_DISTRICT))
                .when(d.isNull() | d.isin(*rules.UNRESOLVED_DISTRICTS), F.lit(rules.OTHER))
                .otherwise(d))
    topic = F.col("topic_code") if "topic_code" in df.columns else F.col("reason")
    if profile.recode_heating:
        topic = F.when(F.col("reason").isin(*rules.HEATING_REASONS), F.lit(rules.HEATING_TOPIC)).otherwise(topic)
    if profile.map_status:
        mapping = rules.PRIMARY_STATUS_MAP_WITH_FEMININE if profile.map_feminine_closed else rules.PRIMARY_STATUS_MAP
        status = _replace(F.col("status"), mapping)
    else:
        status = F.col("status")
    passthrough = [c for c in ("export_file", "row_no", "appeal_id", "reason", "responsible", "address", "object_type",
                               "created_at", *extra_columns) if c in df.columns]
    step1 = df.select(*passthrough, topic.alias("topic"), status.alias("status"),
                      F.when(hit, F.lit(rules.REGISTRY_SUBDISTRICT)).otherwise(F.col("subdistrict")).alias("_sub"),
                      district.alias("_district"))
    if profile.drop_null_topic:
        step1 = step1.where(F.col("topic").isNotNull())
    if profile.drop_null_responsible:
        step1 = step1.where(F.col("responsible").isNotNull())
    if profile.quarterly_district:
        step1 = step1.withColumn("_district", strip_ws("_district")).where(
            ~F.col("_district").isin("", "nan", "None"))
    # Subdistrict rules (on the uncut text) beat the district aliases.
    sub, dist = F.col("_sub"), F.col("_district")
    final_district = None
    for name, target in rules.SUBDISTRICT_DISTRICT.items():
        cond = sub == F.lit(name)
        final_district = F.when(cond, F.lit(target)) if final_district is None else final_district.when(
            cond, F.lit(target))
    for alias, target in rules.DISTRICT_ALIASES.items():
        final_district = final_district.when(dist == F.lit(alias), F.lit(target))
    final_district = final_district.otherwise(dist)
    created = parse_created("created_at")
    step2 = step1.select(*[c for c in passthrough if c != "created_at"], "topic", "status",
                         first_part("_sub").alias("subdistrict"), final_district.alias("district"),
                         created.alias("created_at"))
    if profile.drop_blank_district:
        step2 = step2.where(~strip_ws("district").isin(*rules.UNRESOLVED_DISTRICTS))
    df = step2.withColumn("day", F.to_date("created_at"))
    cols = list(keep_columns or CLEAN_COLUMNS) + [c for c in extra_columns if c not in (keep_columns or CLEAN_COLUMNS)]
    if profile.flag_heating:
        df = df.withColumn("is_heating", F.col("topic").eqNullSafe(F.lit(rules.HEATING_TOPIC)))
        cols.append("is_heating")
    if profile.add_segment:
        df = df.withColumn("segment", segment_of("object_type"))
        cols.append("segment")
    return df.select(*cols)
