"""Exact-size stratified hold-out.

In a stratum of n rows, exactly ``rint(frac * n)`` rows are flagged (half to even).  Which rows is
fixed by a seed: each row gets a 64-bit hash of the seed and its file position, and the rows
with the smallest hashes are chosen.

A stratum may hold a large share of all rows, so no task ever sorts a whole stratum.  The hash
range is cut into ``buckets`` slices; a partial/final aggregate counts rows per (stratum,
slice), a running sum over that small table finds the slice where the quota is reached, rows in
earlier slices are flagged outright, and only the rows of that one boundary slice are moved and ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civic_reports.session import keep

ROW_KEY = ("export_file", "row_no")
# The cuts of so many strata are small enough to send to every task; more are joined by a shuffle.
BROADCAST_STRATA = 50_000


def valid_fractions(fractions: DataFrame) -> DataFrame:
    return fractions.where(F.col("frac").isNotNull() & (F.col("frac") > 0) & (F.col("frac") <= 1))


def invalid_fractions(fractions: DataFrame) -> DataFrame:
    """Alert rows for fractions outside (0, 1] or null; those strata are not sampled."""
    bad = fractions.where(~(F.col("frac").isNotNull() & (F.col("frac") > 0) & (F.col("frac") <= 1)))
    return bad.select(F.lit("invalid_fraction").alias("check"), F.col("subdistrict").alias("subject"),
                      F.col("frac").alias("observed"))


def stratified_holdout(df: DataFrame, fractions: DataFrame, by: str = "subdistrict", seed: int = 42,
                       slice_bits: int = 12) -> DataFrame:
    """Every row once with ``held_out``: an exact-size seeded sample of each listed stratum (of a stratum
    listed twice, the larger fraction counts).

    The hash range is cut into ``2 ** slice_bits`` slices by its top bits, so slice order agrees
    with hash order and the chosen rows are the ones with the smallest hashes.
    """
    strata = valid_fractions(fractions).groupBy(F.col("subdistrict").alias(by)).agg(F.max("frac").alias("frac"))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in ROW_KEY])
    keyed = df.select(*dict.fromkeys([*ROW_KEY, by]), h.alias("_h"),
                      F.shiftrightunsigned(h, 64 - slice_bits).cast("int").alias("_slice"))
    hist = keyed.where(F.col(by).isNotNull()).groupBy(by, "_slice").agg(F.count(F.lit(1)).alias("_cnt")).join(strata, by)
    within = Window.partitionBy(by)
    hist = (hist.withColumn("_k", F.rint(F.col("frac") * F.sum("_cnt").over(within)).cast("long"))
            .withColumn("_upto", F.sum("_cnt").over(within.orderBy("_slice"))))
    # Slices before `_cut` are flagged whole; `_need` rows of the slice `_cut` are.
    reached = F.col("_upto") >= F.col("_k")
    cuts = keep(hist.where(reached).groupBy(by).agg(
        F.min("_slice").alias("_cut"),
        F.min_by(F.col("_k") - F.col("_upto") + F.col("_cnt"), "_slice").alias("_need")))
    marked = keyed.join(F.broadcast(cuts) if cuts.count() <= BROADCAST_STRATA else cuts, by, "left")
    on_cut = F.coalesce(F.col("_slice") == F.col("_cut"), F.lit(False))
    settled = marked.where(~on_cut).select(
        *ROW_KEY, by, F.coalesce(F.col("_slice") < F.col("_cut"), F.lit(False)).alias("held_out"))
    ranked = marked.where(on_cut).withColumn(
        "_pos", F.row_number().over(Window.partitionBy(by).orderBy("_h", *ROW_KEY)))
    return settled.unionByName(ranked.select(*ROW_KEY, by, (F.col("_pos") <= F.col("_need")).alias("held_out")))
