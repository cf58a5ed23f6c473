"""Data-quality checks returned as DataFrames of alerts or of offending rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.functions.columns import parse_created
from civic_reports.operators.crosstab import leading_non_heating
from civic_reports.operators.incidents import address_key
from civic_reports.operators.grid import expand, zero_fill
from civic_reports.operators.periods import row_count
from civic_reports.session import keep

ALERT_SCHEMA = "check string, subject string, observed long, expected long"
# Length of the slots that an address's history is cut into, in times of the span within which rows match.
SLOT_SPANS = 16


def created_at_parse_alerts(appeals: DataFrame) -> DataFrame:
    """Rows whose creation time is missing or unreadable, with the raw text."""
    return appeals.where(parse_created("created_at").isNull()).select(
        "export_file", "row_no", "appeal_id", F.col("created_at").alias("created_text"))


def subdistrict_coverage_alerts(clean_half_day: DataFrame, district_dim: DataFrame, k: int = 10) -> DataFrame:
    """Territories whose leading-topic rows cover fewer or more subdistricts than expected.

    observed counts distinct non-null subdistricts among a territory's non-heating rows of the
    city-wide leading topics (0 without rows); a null bound never fires.
    """
    top = leading_non_heating(clean_half_day, k).select("topic")
    rows = (clean_half_day.where(~F.col("is_heating"))
            .join(F.broadcast(top), "topic", "left_semi"))
    observed = rows.groupBy("district").agg(F.count_distinct("subdistrict").alias("observed"))
    territories = district_dim.where(F.col("is_territory")).select(
        "district", F.col("min_subdistricts").cast("long").alias("min_expected"),
        F.col("max_subdistricts").cast("long").alias("max_expected"))
    joined = territories.join(observed, "district", "left").withColumn(
        "observed", F.coalesce("observed", F.lit(0)).cast("long"))
    too_few = F.col("min_expected").isNotNull() & (F.col("observed") < F.col("min_expected"))
    too_many = F.col("max_expected").isNotNull() & (F.col("observed") > F.col("max_expected"))
    fires = F.when(F.col("district") == F.lit(rules.DISTRICT_ALIASES["НАО"]), too_many).otherwise(too_few | too_many)
    return joined.where(fires).select("district", "observed", "min_expected", "max_expected")


def heating_feed_coverage(clean_half_day: DataFrame, feed: DataFrame, district_dim: DataFrame) -> DataFrame:
    """Rows of the heating feed against heating rows of the primary export, per territory and morning.

    A morning's feed file brings the tickets of the day before, and a few older ones, so a file belongs to the
    morning after its latest creation date.  ``feed_missing`` marks mornings without a file, from the first
    morning with rows to the last.  Each feed is read once, for a count table.
    """
    morning = F.date_add(F.to_date("created_at"), 1).alias("morning")
    district = F.when(F.col("district").isin(*rules.DISTRICT_ALIASES), F.lit(rules.DISTRICT_ALIASES["НАО"])).otherwise(
        F.col("district")).alias("district")
    arrived = keep(feed.where(F.col("created_at").isNotNull()).groupBy("export_file", morning, district).agg(
        F.count(F.lit(1)).alias("feed_n")))
    primary = clean_half_day.where(F.col("is_heating") & F.col("created_at").isNotNull()).groupBy(morning, "district").agg(
        row_count(clean_half_day).alias("primary_n"))
    counts = (arrived.groupBy("morning", "district").agg(F.sum("feed_n").alias("feed_n"))
              .unionByName(primary, allowMissingColumns=True).groupBy("morning", "district")
              .agg(F.sum("feed_n").alias("feed_n"), F.sum("primary_n").alias("primary_n")))
    with_file = arrived.groupBy("export_file").agg(F.max("morning").alias("morning")).select("morning").distinct()
    mornings = arrived.select(F.explode(F.sequence(F.min("morning"), F.max("morning"))).alias("morning")).join(
        with_file.withColumn("_file", F.lit(True)), "morning", "left")
    territories = district_dim.where(F.col("is_territory")).agg(F.collect_list("district")).scalar()
    filled = zero_fill(expand(mornings, territories, "district"), counts, ["morning", "district"], ["feed_n", "primary_n"])
    return filled.select("morning", "district", "feed_n", "primary_n", F.col("_file").isNull().alias("feed_missing"))


def geography_conflicts(clean: DataFrame, gazetteer: DataFrame, district_dim: DataFrame) -> DataFrame:
    """Subdistricts whose appeals carry another district than the gazetteer gives them, or that it lacks.

    The gazetteer's last complete row of a subdistrict counts.  ``subdistrict_n`` counts all the subdistrict's rows in
    territories, agreeing ones included.
    """
    territories = district_dim.where(F.col("is_territory")).select("district")
    rows = clean.where(F.col("subdistrict") != "").join(territories, "district", "left_semi")
    counts = rows.groupBy("subdistrict", "district").agg(row_count(rows).alias("n"))
    expected = gazetteer.where("subdistrict IS NOT NULL AND district IS NOT NULL").groupBy("subdistrict").agg(
        F.max_by("district", "seq").alias("expected")).replace(rules.DISTRICT_ALIASES, subset="expected")
    whole = F.sum("n").over(Window.partitionBy("subdistrict"))
    return (counts.withColumn("subdistrict_n", whole).join(expected, "subdistrict", "left")
            .where(~F.col("expected").eqNullSafe(F.col("district")))
            .select("subdistrict", "district", "expected", "n", "subdistrict_n"))


def surge_alerts(clean_half_day: DataFrame, past_days: int = 28, least: int = 3, factor: int = 3) -> DataFrame:
    """Days on which a topic brought a subdistrict far more appeals than the ``past_days`` before.

    ``expected`` and ``spread`` are the mean and the standard deviation of the past daily counts, days without appeals
    included.  A surge has ``least`` appeals and exceeds expected + factor x spread; this is decided in whole
    numbers, so a count that only reaches the bound raises no alert.  The first ``past_days`` days have no past.
    """
    rows = clean_half_day.where(F.col("day").isNotNull() & (F.col("subdistrict") != "")).withColumn("at", F.unix_date("day"))
    counts = keep(rows.groupBy("day", "at", "subdistrict", "topic").agg(F.count_distinct("appeal_id").alias("n")))
    past = Window.partitionBy("subdistrict", "topic").orderBy("at").rangeBetween(-past_days, -1)
    total, squares = (F.coalesce(F.sum(c).over(past), F.lit(0)) for c in (F.col("n"), F.col("n") * F.col("n")))
    judged = counts.withColumns({"total": total, "squares": squares})
    excess = past_days * F.col("n") - F.col("total")
    variance = past_days * F.col("squares") - F.col("total") * F.col("total")
    first = counts.agg(F.min("at")).scalar()
    surge = (F.col("n") >= least) & (excess > 0) & (excess * excess > factor * factor * variance) & (F.col("at") >= first + past_days)
    return judged.where(surge).select("day", "subdistrict", "topic", "n", (F.col("total") / past_days).alias("expected"),
                                      (F.sqrt(variance) / past_days).alias("spread"))


def two_feed_duplicates(clean_half_day: DataFrame, feed: DataFrame, within_hours: int = 24) -> DataFrame:
    """Every heating-feed row with the primary heating appeal at its address that is nearest in time, if any.

    Rows match when their creation times are at most ``within_hours`` apart.  Both feeds are put in one order of time per
    address and read through once each way, so that neither is held in memory and no pair of matching rows is made.
    Long histories of an address are cut into slots; an appeal near the edge of a slot is in both.

    Matches are counted by running sums: an appeal matches from ``within_hours`` before its time to as long after it, and
    the stretches of an appeal that was exported with several times are joined where they overlap.
    """
    span = within_hours * 3_600_000_000
    place, at = address_key("address").alias("place"), F.unix_micros("created_at").alias("at")
    slot = lambda time: F.floor(time / (SLOT_SPANS * span))
    primary = clean_half_day.where(F.col("is_heating") & F.col("created_at").isNotNull()).select(
        place, at, "appeal_id", F.col("created_at").alias("primary_created_at")).where("place IS NOT NULL")
    primary = primary.withColumn("slot", F.explode(F.sequence(slot(F.col("at") - span), slot(F.col("at") + span))))
    times = Window.partitionBy("place", "slot", "appeal_id").orderBy("at")
    known = F.col("appeal_id").isNotNull()
    stretches = primary.withColumns({
        "opens": known & F.coalesce(F.col("at") - F.lag("at").over(times) > 2 * span, F.lit(True)),
        "closes": known & F.coalesce(F.lead("at").over(times) - F.col("at") > 2 * span, F.lit(True))})
    mark = lambda shift, step: F.struct(F.lit(shift).cast("long").alias("shift"), step.cast("int").alias("step"))
    marks = stretches.select("*", F.inline(F.array(
        mark(0, F.lit(0)), mark(-span, F.col("opens")), mark(span + 1, -F.col("closes").cast("int")))))
    marks = marks.where("shift = 0 OR step <> 0").select(
        "place", "slot", "appeal_id", (F.col("at") + F.col("shift")).alias("at"), "step",
        F.when(F.col("shift") == 0, F.struct("at", "primary_created_at", "appeal_id")).alias("match"))

    rows = feed.select("export_file", "row_no", "ticket_no", place, at)
    can_match = F.col("place").isNotNull() & F.col("at").isNotNull()
    asked = rows.where(can_match).withColumns({"slot": slot(F.col("at")), "asked": F.lit(True)})
    both = marks.withColumn("asked", F.lit(False)).unionByName(asked, allowMissingColumns=True)
    # of appeals made at the same time the one with the smallest number is read last, and feed rows come after them
    upwards, downwards = (Window.partitionBy("place", "slot").orderBy(time, "asked", F.desc("appeal_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow) for time in (F.asc("at"), F.desc("at")))
    found = both.withColumns({"before": F.last("match", ignorenulls=True).over(upwards), "n_matches": F.sum("step").over(upwards),
                              "after": F.last("match", ignorenulls=True).over(downwards)}).where("asked")

    def near(side: str) -> Column:
        apart = F.abs(F.col(f"{side}.at") - F.col("at"))
        return F.when(apart <= span, F.struct(apart.alias("apart"), f"{side}.primary_created_at", f"{side}.appeal_id"))

    matched = found.withColumn("near", F.least(near("before"), near("after"))).select(
        "export_file", "row_no", "ticket_no", "near.appeal_id", "near.primary_created_at",
        F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"))
    return matched.unionByName(rows.where(~can_match).select("export_file", "row_no", "ticket_no", F.lit(0).cast("long").alias("n_matches")),
                               allowMissingColumns=True)
