"""District summaries: period counts, shares, per-capita rates and headline changes.

Pattern used throughout: aggregate the facts once to the finest grain a result needs (for
example ``day x district``), then derive every figure from that small count table.  Densifying
against the 13-row district dimension and adding total rows happen on aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civic_reports import rules
from civic_reports.session import keep
from civic_reports.functions.columns import headline_percent_change
from civic_reports.operators.periods import CURR, PREV, WEIGHT, count_where, period_counts, row_count, weight_of

SUMMARY_COLUMNS = ("district", "row_kind", "ord", "prev", "curr", "share", "rate")


def dims(district_dim: DataFrame) -> DataFrame:
    return district_dim.select("district", "ord", "population", "is_territory")


def territory_population(district_dim: DataFrame):
    """Scalar column: the city's population, the sum over territories (never over all rows)."""
    return district_dim.where(F.col("is_territory")).agg(F.sum("population")).scalar()


def period_district_counts(clean: DataFrame, days: DataFrame | None = None, key: str = "district") -> DataFrame:
    """``key, prev, curr`` row counts of rows with a day, periods as :func:`split_periods` defines.

    The facts are aggregated once to ``day x key``; the day split and the period sums both come
    from that aggregate.
    """
    labelled = period_counts(clean, [key], days)
    return labelled.groupBy(key).agg(
        F.sum(F.when(F.col("period") == PREV, F.col("n")).otherwise(0)).cast("long").alias("prev"),
        F.sum(F.when(F.col("period") == CURR, F.col("n")).otherwise(0)).cast("long").alias("curr"))


def densify_districts(counts: DataFrame, district_dim: DataFrame, value_cols: list[str]) -> DataFrame:
    """Every district_dim district gets a row (values 0 when absent); other texts keep theirs with null ord.

    Both inputs hold one row per district, so this is a union and one aggregate rather than a
    full outer join.
    """
    listed = dims(district_dim).select("district", "ord", "population", "is_territory",
                                       *[F.lit(None).cast("long").alias(c) for c in value_cols])
    seen = counts.select("district", F.lit(None).cast("long").alias("ord"), F.lit(None).cast("long").alias("population"),
                         F.lit(None).cast("boolean").alias("is_territory"),
                         *[F.col(c).cast("long").alias(c) for c in value_cols])
    both = listed.unionByName(seen)
    return both.groupBy("district").agg(
        F.max("ord").alias("ord"), F.max("population").alias("population"), F.max("is_territory").alias("is_territory"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in value_cols])


def _summary_rows(cells: DataFrame, district_dim: DataFrame, prev_total_expr) -> DataFrame:
    """Add share, rate and the total row to densified ``district, ord, population, prev, curr``.

    ``cells`` holds one row per district, so the current total is a window over that small table
    and the city's population is summed from its territory rows.
    """
    total_curr = F.sum("curr").over(Window.partitionBy())
    district_rows = cells.select(
        "district", F.lit("district").alias("row_kind"), "ord", "prev", "curr",
        (F.try_divide(F.col("curr").cast("double"), total_curr.cast("double")) * F.lit(100.0)).alias("share"),
        F.try_divide(F.col("curr") * F.lit(1000.0), F.col("population").cast("double")).alias("rate"))
    total_row = cells.agg(prev_total_expr.cast("long").alias("prev"), F.sum("curr").cast("long").alias("curr"),
                          F.sum(F.when(F.col("is_territory"), F.col("population"))).alias("_city")).select(
        F.lit(rules.TOTAL).alias("district"), F.lit("total").alias("row_kind"), F.lit(None).cast("long").alias("ord"),
        "prev", "curr", F.lit(100.0).alias("share"),
        F.try_divide(F.col("curr") * F.lit(1000.0), F.col("_city").cast("double")).alias("rate"))
    return district_rows.unionByName(total_row)


def district_summary(clean: DataFrame, district_dim: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Per district and in total: prev and curr counts, share of the current total, rate per 1,000.

    Every district_dim district has a row (0 when absent); other district texts have ord null.
    """
    cells = densify_districts(period_district_counts(clean, days), district_dim, ["prev", "curr"])
    return _summary_rows(cells, district_dim, F.sum("prev"))


def baseline_for(baselines: DataFrame, report_date=None, shift: str = "08:00") -> DataFrame:
    """``district, prev`` typed baselines of one report date and shift (default: the latest date)."""
    date_col = F.lit(report_date).cast("date") if report_date is not None else baselines.agg(
        F.max("report_date")).scalar()
    return (baselines.where((F.col("report_date") == date_col) & (F.col("shift") == F.lit(shift)))
            .select("district", F.col("prev").cast("long").alias("prev")))


def district_summary_baseline(clean: DataFrame, district_dim: DataFrame, baselines: DataFrame,
                              report_date=None, shift: str = "08:00") -> DataFrame:
    """District summary of the daily and shift reports: curr counts all rows, prev is the typed baseline.

    A missing baseline gives a null prev; the total's prev sums the non-null ones.  Without rows no share is defined.
    """
    counts = clean.groupBy("district").agg(row_count(clean).alias("curr"))
    cells = densify_districts(counts, district_dim, ["curr"])
    cells = cells.join(baseline_for(baselines, report_date, shift), "district", "left")
    table = _summary_rows(cells, district_dim, F.sum("prev"))
    return table.withColumn("share", F.when((F.col("row_kind") != "total") | (F.col("curr") > 0), F.col("share")))


def headline_change(clean: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """One row: prev and curr totals and their whole-percent change, never 0 for a real change."""
    totals = period_counts(clean, [], days).agg(
        F.coalesce(F.sum(F.when(F.col("period") == PREV, F.col("n"))), F.lit(0)).cast("long").alias("prev"),
        F.coalesce(F.sum(F.when(F.col("period") == CURR, F.col("n"))), F.lit(0)).cast("long").alias("curr"))
    return totals.select("prev", "curr", headline_percent_change("prev", "curr").alias("change_pct"))


def district_rates(clean: DataFrame, district_dim: DataFrame, per: float = 100000.0) -> DataFrame:
    """Listed districts with rows: n, population and n / population x per; plus the city-wide total row."""
    counts = clean.groupBy("district").agg(row_count(clean).alias("n"))
    listed = dims(district_dim).join(counts, "district", "inner")
    rows = listed.select("district", F.lit("district").alias("row_kind"), "ord", F.col("n").cast("long").alias("n"),
                         F.col("population").cast("long").alias("population"))
    city = territory_population(district_dim)
    total = listed.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")).select(
        F.lit(rules.TOTAL).alias("district"), F.lit("total").alias("row_kind"), F.lit(None).cast("long").alias("ord"),
        "n", city.cast("long").alias("population"))
    out = rows.unionByName(total)
    return out.withColumn("rate", F.try_divide(F.col("n").cast("double"), F.col("population").cast("double"))
                          * F.lit(float(per)))


def heating_district_counts(clean_half_day: DataFrame, district_dim: DataFrame) -> DataFrame:
    """Primary and heating counts per district (from the ``is_heating`` flag) and their sum."""
    counts = clean_half_day.groupBy("district").agg(
        count_where(clean_half_day, ~F.col("is_heating")).alias("primary"),
        count_where(clean_half_day, F.col("is_heating")).alias("heating"))
    cells = densify_districts(counts, district_dim, ["primary", "heating"])
    return cells.select("district", "ord", "primary", "heating", (F.col("primary") + F.col("heating")).alias("total"))


def heating_feed_districts(heating: DataFrame) -> DataFrame:
    """Heating-feed districts with the new-territory aliases merged."""
    d = F.col("district")
    merged = F.when(d.isin(*rules.DISTRICT_ALIASES.keys()), F.lit(rules.DISTRICT_ALIASES["НАО"])).otherwise(d)
    return heating.withColumn("district", merged)


def two_feed_district_counts(clean_daily: DataFrame, heating: DataFrame, district_dim: DataFrame) -> DataFrame:
    """Primary-export and heating-feed district counts side by side, zero-filled, with their sum.

    Both feeds are tagged and aggregated in one pass over their union.
    """
    primary = clean_daily.select("district", F.lit(True).alias("_primary"), weight_of(clean_daily).alias(WEIGHT))
    feed = heating_feed_districts(heating).where(F.col("district").isNotNull()).select(
        "district", F.lit(False).alias("_primary"), weight_of(heating).alias(WEIGHT))
    both = primary.unionByName(feed)
    counts = both.groupBy("district").agg(
        count_where(both, F.col("_primary")).alias("primary"), count_where(both, ~F.col("_primary")).alias("heating"))
    cells = densify_districts(counts, district_dim, ["primary", "heating"])
    return cells.select("district", "ord", "primary", "heating", (F.col("primary") + F.col("heating")).alias("total"))


def weekly_summary_backfill(clean: DataFrame, district_dim: DataFrame) -> DataFrame:
    """Week-on-week comparison of every district_dim district for every week of the history.

    Weeks start on Monday and run from the earliest to the latest week holding a row; empty
    weeks are filled with 0.  The facts are aggregated to ``week x district`` first, and that
    small table is kept so the week range and the counts share one pass over the facts.
    """
    weekly = (clean.where(F.col("day").isNotNull())
              .withColumn("week_start", F.date_trunc("week", F.col("day")).cast("date"))
              .groupBy("week_start", "district").agg(row_count(clean).alias("curr")))
    weekly = keep(weekly)
    listed = weekly.join(district_dim.select("district"), "district", "left_semi")
    bounds = weekly.agg(F.struct(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))).scalar()
    grid = district_dim.select("district", F.explode(F.sequence(bounds["lo"], bounds["hi"], F.expr("INTERVAL 7 DAYS")))
                               .alias("week_start"))
    filled = grid.join(listed, ["week_start", "district"], "left").withColumn(
        "curr", F.coalesce("curr", F.lit(0)).cast("long"))
    by_district = Window.partitionBy("district").orderBy("week_start")
    out = filled.withColumn("prev", F.coalesce(F.lag("curr").over(by_district), F.lit(0)).cast("long"))
    return out.select("week_start", "district", "prev", "curr", (F.col("curr") - F.col("prev")).alias("diff"),
                      headline_percent_change("prev", "curr").alias("change_pct"))


__all__ = ["district_summary", "district_summary_baseline", "headline_change", "district_rates",
           "heating_district_counts", "two_feed_district_counts", "weekly_summary_backfill",
           "period_district_counts", "densify_districts"]
