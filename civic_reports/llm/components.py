"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_reports.llm.storage import keep


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns `id` and `component`.

    `links` has two columns of ids. Every pass turns the links of an id towards its smallest neighbour, first from
    the larger neighbours and then from the smaller ones ("large star, small star"), so long chains fold up in a
    logarithmic number of passes and an id with very many neighbours only ever contributes a minimum. Ids without a
    link to another id, and links with a null end, are left out.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = keep(edges.where("u > v").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        seen = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        turned = edges.join(lowest, "u")
        edges = keep(turned.select("v", "m").where("v > m").union(lowest.select("u", "m")).distinct().toDF("u", "v"))
