"""Filling in missing districts, and recoding topics from the topic map.

A row is *unresolved* when its district is null, or blank or city-wide after trimming.  Only
unresolved rows take part in lookups that need a shuffle; resolved rows pass straight through.
Organisation-name matching (tokens and phrases) runs on the distinct organisation names, not on
fact rows, and the result is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.functions.columns import first_part, strip_ws
from civic_reports.session import keep

ROW_KEY = ("export_file", "row_no")
SALTS = 32


def look_up(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of rows with a lookup table that has one row per key.

    The rows of a key, and those without one, are spread over ``SALTS`` parts, each of which meets its own copy
    of the lookup row, so that a frequent organisation or a missing ticket number doesn't land in one task.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*ROW_KEY), F.lit(SALTS)))
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(copies, [*keys, "_salt"], "left").drop("_salt")


def is_unresolved(district: Column | str = "district") -> Column:
    d = F.col(district) if isinstance(district, str) else district
    return d.isNull() | strip_ws(d).isin(*rules.UNRESOLVED_DISTRICTS)


# Topic map ------------------------------------------------------------------------------------

def topic_codes(topic_map: DataFrame) -> DataFrame:
    """One code per reason: among the distinct (reason, code) pairs, the one first seen latest wins."""
    pairs = topic_map.groupBy("reason", "topic_code").agg(F.min("seq").alias("first_seq"))
    return pairs.groupBy("reason").agg(F.max_by("topic_code", "first_seq").alias("_code"))


def recode_topics(appeals: DataFrame, topic_map: DataFrame) -> DataFrame:
    """Overwrite each row's topic code from its reason; unmapped reasons get null and ``mapped`` false."""
    codes = topic_codes(topic_map)
    joined = appeals.join(codes, "reason", "left")
    return joined.select(*ROW_KEY, "reason", F.col("_code").alias("topic_code"),
                         F.col("_code").isNotNull().alias("mapped"))


def unmapped_reasons(appeals: DataFrame, topic_map: DataFrame) -> DataFrame:
    """Alert rows: reasons of the appeals without a code in the topic map, with their row counts."""
    codes = topic_codes(topic_map)
    return (appeals.join(codes, "reason", "left_anti").groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit("reason_without_code").alias("check"), F.col("reason").alias("subject"),
                    F.col("n").alias("observed"), F.lit(0).cast("long").alias("expected")))


# Gazetteer by subdistrict ---------------------------------------------------------------------

def gazetteer_districts(gazetteer: DataFrame) -> DataFrame:
    """Subdistrict -> district; null rows ignored, the last (greatest seq) of repeated names wins."""
    return (gazetteer.where(F.col("subdistrict").isNotNull() & F.col("district").isNotNull())
            .groupBy("subdistrict").agg(F.max_by("district", "seq").alias("_gazetteer_district")))


def _apply(df: DataFrame, found: Column) -> DataFrame:
    hit = is_unresolved("district") & found.isNotNull()
    return df.select(*ROW_KEY, F.when(hit, found).otherwise(F.col("district")).alias("district"),
                     hit.alias("resolved"))


def impute_by_subdistrict(appeals: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Unresolved rows take the gazetteer district of their first subdistrict (exact match)."""
    lookup = gazetteer_districts(gazetteer)
    keyed = appeals.withColumn("_key", first_part("subdistrict"))
    joined = keyed.join(lookup, keyed["_key"] == lookup["subdistrict"], "left").drop(lookup["subdistrict"])
    return _apply(joined, F.col("_gazetteer_district"))


# Organisation names: tokens and lemmas --------------------------------------------------------

_NOT_CYRILLIC = r"(?U)[^а-яё\s]"


def words(text: Column) -> Column:
    """Lower-cased Cyrillic words: other characters become spaces, then split on white space."""
    cleaned = F.regexp_replace(F.lower(text), _NOT_CYRILLIC, " ")
    return F.filter(F.split(cleaned, r"(?U)\s+"), lambda w: w != F.lit(""))


def _lemma_sets(names: DataFrame, key: str, text: Column, lemmas: DataFrame) -> DataFrame:
    """``key, lemma`` for every distinct lemma of the words of ``text`` (unknown words stand for themselves)."""
    exploded = names.select(key, F.explode(words(text)).alias("form")).distinct()
    forms = lemmas.select("form", "lemma").distinct()
    joined = exploded.join(forms, "form", "left")
    return joined.select(key, F.coalesce("lemma", "form").alias("lemma")).distinct()


def organisation_districts_by_tokens(organisations: DataFrame, gazetteer: DataFrame, lemmas: DataFrame) -> DataFrame:
    """``responsible -> district`` for organisation names holding every lemma of a gazetteer name.

    Gazetteer names are lower-cased with 'район' removed; names without words never match.  Among
    matching gazetteer rows the smallest seq wins.
    """
    gz = gazetteer.where(F.col("subdistrict").isNotNull() & F.col("district").isNotNull())
    gz_names = gz.select("seq", "district",
                         F.regexp_replace(F.lower("subdistrict"), rules.GAZETTEER_STOP_WORD, "").alias("_name"))
    name_lemmas = _lemma_sets(gz_names, "seq", F.col("_name"), lemmas)
    sizes = name_lemmas.groupBy("seq").agg(F.count(F.lit(1)).alias("_size"))
    org_lemmas = _lemma_sets(organisations.where(F.col("responsible").isNotNull()), "responsible",
                             F.col("responsible"), lemmas)
    hits = org_lemmas.join(name_lemmas, "lemma").groupBy("responsible", "seq").agg(F.count(F.lit(1)).alias("_hits"))
    full = hits.join(sizes, "seq").where(F.col("_hits") == F.col("_size"))
    full = full.join(gz_names.select("seq", "district"), "seq")
    return full.groupBy("responsible").agg(F.min_by("district", "seq").alias("_token_district"))


def impute_by_tokens(appeals: DataFrame, gazetteer: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Unresolved rows take the district of the first gazetteer name whose lemmas all occur in the
    organisation's name."""
    candidates = is_unresolved("district") & F.col("responsible").isNotNull()
    keyed = appeals.withColumn("_candidate", candidates)
    todo = keyed.where(F.col("_candidate"))
    rest = keyed.where(~F.col("_candidate")).withColumn("_token_district", F.lit(None).cast("string"))
    found = organisation_districts_by_tokens(todo.select("responsible").distinct(), gazetteer, lemmas)
    return _apply(look_up(todo, found, ["responsible"]).unionByName(rest), F.col("_token_district"))


# Organisation names: district phrases ---------------------------------------------------------

def phrase_district(responsible: Column, phrases=None) -> Column:
    """District of the longest district phrase in the lower-cased name (then the earliest listed)."""
    phrases = phrases if phrases is not None else rules.district_phrases()
    ordered = sorted(phrases, key=lambda p: (-len(p[0]), p[2]))
    low = F.lower(responsible)
    expr = None
    for phrase, district, _ in ordered:
        cond = low.contains(phrase)
        expr = F.when(cond, F.lit(district)) if expr is None else expr.when(cond, F.lit(district))
    return expr


def impute_by_phrase(appeals: DataFrame, phrases=None) -> DataFrame:
    """Unresolved rows take the district of the administrative-district phrase in the organisation name."""
    return _apply(appeals, phrase_district(F.col("responsible"), phrases))


# Ticket lookups -------------------------------------------------------------------------------

def abbreviate_district(name: Column, names: dict = rules.FULL_DISTRICT_NAMES) -> Column:
    """Full district names ('Центральный округ') to codes; other names pass through trimmed."""
    trimmed = strip_ws(name)
    mapping = F.create_map(*[x for full, code in names.items()
                             for x in (F.lit(full + rules.FULL_DISTRICT_SUFFIX), F.lit(code))])
    return F.coalesce(F.try_element_at(mapping, trimmed), trimmed)


def ticket_districts(lookup: DataFrame) -> DataFrame:
    """One district per (source system, ticket number): the latest check wins, then the greatest text."""
    valid = lookup.where(F.col("district").isNotNull())
    best = valid.groupBy("source_system", "external_id").agg(
        F.max(F.struct("checked_at", "district")).alias("_best"))
    return best.select("source_system", F.col("external_id").alias("_ticket"),
                       abbreviate_district(F.col("_best.district")).alias("_ticket_district"))


def impute_by_ticket(appeals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Unresolved rows take the district looked up for their ticket, abbreviated.

    Only unresolved rows with a non-empty ticket number are joined (a shuffle of that small
    share); all other rows pass through without moving.
    """
    ticket = strip_ws("external_id")
    candidates = is_unresolved("district") & ticket.isNotNull() & (ticket != "")
    keyed = appeals.withColumn("_ticket", ticket).withColumn("_candidate", candidates)
    todo = keyed.where(F.col("_candidate"))
    rest = keyed.where(~F.col("_candidate")).withColumn("_ticket_district", F.lit(None).cast("string"))
    found = todo.join(ticket_districts(lookup), ["source_system", "_ticket"], "left")
    return _apply(found.unionByName(rest), F.col("_ticket_district"))


# Cascade --------------------------------------------------------------------------------------

def resolve_districts(appeals: DataFrame, gazetteer: DataFrame, lemmas: DataFrame, lookup: DataFrame,
                      phrases=None) -> DataFrame:
    """Impute missing districts by a cascade in which the first hit wins, recording ``resolved_by``.

    Before the cascade the long roads-agency spelling goes to its pseudo-district and the
    subdistrict is cut to its first name.  Steps: gazetteer by subdistrict, organisation-name
    lemmas, district phrases, ticket lookup.  Unresolved rows that no step fills keep their value.
    The unresolved rows are kept apart once and only they are joined.
    """
    base = (appeals
            .withColumn("district", F.when(F.col("responsible") == F.lit(rules.ROADS_AGENCY_LONG),
                                           F.lit(rules.ROADS_AGENCY_DISTRICT)).otherwise(F.col("district")))
            .withColumn("subdistrict", first_part("subdistrict")))
    open_rows = keep(base.where(is_unresolved("district")).select(
        *ROW_KEY, "appeal_id", "subdistrict", "district", "responsible", "source_system", "external_id"))
    done = base.where(~is_unresolved("district")).select(
        *ROW_KEY, "appeal_id", "subdistrict", "district", F.lit(None).cast("string").alias("resolved_by"))

    gz = gazetteer_districts(gazetteer)
    step = look_up(open_rows, gz, ["subdistrict"])
    orgs = open_rows.select("responsible").distinct()
    step = look_up(step, organisation_districts_by_tokens(orgs, gazetteer, lemmas), ["responsible"])
    step = step.withColumn("_phrase_district", phrase_district(F.col("responsible"), phrases))
    ticket = strip_ws("external_id")
    step = step.withColumn("_ticket", F.when(ticket != "", ticket))
    step = look_up(step, ticket_districts(lookup), ["source_system", "_ticket"])
    found = [("subdistrict", "_gazetteer_district"), ("tokens", "_token_district"),
             ("phrase", "_phrase_district"), ("ticket", "_ticket_district")]
    by = None
    for name, c in found:
        by = F.when(F.col(c).isNotNull(), F.lit(name)) if by is None else by.when(F.col(c).isNotNull(), F.lit(name))
    filled = step.select(*ROW_KEY, "appeal_id", "subdistrict",
                         F.coalesce(*[F.col(c) for _, c in found], F.col("district")).alias("district"),
                         by.alias("resolved_by"))
    return done.unionByName(filled)
