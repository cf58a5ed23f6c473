"""How organisations deal with appeals: times until closing, and faults that return after it.

``clean`` has ``exported_at``.  An appeal's rows of all exports are first folded into one row per appeal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.operators.history import EXPORT_ORDER
from civic_reports.operators.incidents import address_key

CLOSING_LIMIT_DAYS = (1, 3, 7)
RETURN_HOURS = 336
_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def appeal_courses(clean: DataFrame, *last_reported: str) -> DataFrame:
    """One row per appeal: the columns ``last_reported`` as last exported, the earliest creation and closing times,
    and when it was last exported; times in microseconds.

    Most appeals are exported once, so their rows are sent to their appeal as they are: folding them before that
    as well would sort every input file in memory and leave nearly as many rows.
    """
    rows = clean.select("appeal_id", *EXPORT_ORDER, *last_reported, "created_at", (F.col("status") == rules.STATUS_CLOSED).alias("is_closed"))
    latest = F.max_by(F.struct(*last_reported), F.struct(*EXPORT_ORDER))
    exported = F.unix_micros(F.col("exported_at").cast("timestamp"))
    return rows.repartition("appeal_id").groupBy("appeal_id").agg(
        latest.alias("_last"), F.min(F.unix_micros("created_at")).alias("created"),
        F.min(F.when(F.col("is_closed"), exported)).alias("closed"),
        F.max(exported).alias("seen")).select("appeal_id", "_last.*", "created", "closed", "seen")


def closing_times(clean: DataFrame, limit_days: tuple[int, ...] = CLOSING_LIMIT_DAYS) -> DataFrame:
    """Share of each organisation's appeals closed within some days, open ones counting as long as they were watched.

    This is the Kaplan-Meier estimate: of the appeals that reach a duration at which some were closed, those
    closed then are taken off, and the shares that stay open are multiplied.  Durations beyond the longest
    limit are counted together, so an organisation has a bounded number of them however many appeals it has.
    """
    longest = max(limit_days) * _DAY
    lasted = F.coalesce("closed", "seen") - F.col("created")
    ended = appeal_courses(clean, "responsible").where(F.col("responsible").isNotNull() & (lasted >= 0)).select(
        "responsible", F.least(lasted, F.lit(longest + 1)).alias("lasted"), "closed")
    steps = ended.groupBy("responsible", "lasted").agg(F.count(F.lit(1)).alias("n"), F.count("closed").alias("closed"))
    at_least = Window.partitionBy("responsible").orderBy(F.desc("lasted")).rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("open", 1.0 - F.col("closed") / F.sum("n").over(at_least))
    limits = F.explode(F.array(*[F.lit(d).cast("long") for d in limit_days])).alias("limit_days")
    stays = F.coalesce(F.product(F.when((F.col("lasted") <= F.col("limit_days") * _DAY) & (F.col("closed") > 0), F.col("open"))), F.lit(1.0))
    watched = F.sum(F.when(F.col("lasted") >= F.col("limit_days") * _DAY, F.col("n")).otherwise(0))
    shares = steps.select("*", limits).groupBy("responsible", "limit_days").agg(
        F.sum("n").alias("n_appeals"), watched.alias("watched_n"), stays.alias("_stays"))
    known = (F.col("watched_n") > 0) | (F.col("_stays") == 0)
    return shares.select("responsible", "limit_days", "n_appeals", "watched_n", F.when(known, 1.0 - F.col("_stays")).alias("closed_share"))


def returning_faults(clean: DataFrame, last_export, within_hours: int = RETURN_HOURS) -> DataFrame:
    """Closed appeals per organisation and topic, and those followed by another one on the same topic and address.

    An appeal returned when another was created after it was closed and at most ``within_hours`` later.  Appeals
    closed less than that before ``last_export``, a scalar timestamp, can't be judged yet and don't count.
    Creations and closings of one address and topic are put in order together, and each closing counts the
    creations in the hours after it, so appeals are never paired.
    """
    span = within_hours * _HOUR
    judged = F.col("responsible").isNotNull() & (F.col("closed") <= F.unix_micros(last_export.cast("timestamp")) - span)
    appeals = appeal_courses(clean, "responsible", "topic", "address").select(
        address_key("address").alias("address"), "topic", "responsible", "created", F.when(judged, F.col("closed")).alias("closed")).where(
        F.col("address").isNotNull() & F.col("topic").isNotNull())
    own = F.coalesce(F.col("created").between(F.col("closed") + 1, F.col("closed") + span), F.lit(False)).cast("int")
    creation = F.struct(F.col("created").alias("at"), F.lit(1).alias("is_new"), F.lit(None).cast("string").alias("responsible"), F.lit(0).alias("own"))
    closing = F.struct(F.col("closed").alias("at"), F.lit(0).alias("is_new"), "responsible", own.alias("own"))
    events = appeals.repartition("address", "topic").select("address", "topic", F.inline(F.array(creation, closing))).where("at IS NOT NULL")
    in_order = Window.partitionBy("address", "topic").orderBy("at")
    created_until = lambda later: F.sum("is_new").over(in_order.rangeBetween(Window.unboundedPreceding, later))
    closings = events.withColumn("followers", created_until(span) - created_until(0) - F.col("own")).where("is_new = 0")
    return closings.groupBy("responsible", "topic").agg(
        F.count(F.lit(1)).alias("closed_n"), F.count_if(F.col("followers") > 0).alias("returned_n"))
