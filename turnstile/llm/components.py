"""Connected components of a link table, without gathering links on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One star operation over links (u, v) with u > v: the neighbours of each node are
    linked to the smallest node around it. Minima combine before the shuffle and the
    join back splits at run time, so a node with very many links stays no bottleneck."""
    if large:
        around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = links
    least = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = around.join(least, "u")
    if large:
        out = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v"))
        )
    return out.where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(u, v)`` but the roots themselves, where
    the root is the smallest node that can be reached. Alternates large and small stars
    until the links stop changing; each step is checkpointed to shared storage."""
    links = materialize(
        links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    )
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = seen
        links = materialize(_star(_star(links, True), False))
