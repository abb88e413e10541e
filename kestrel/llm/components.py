"""Connected components of a graph held in a DataFrame.

Alternates between hanging larger neighbours and smaller neighbours under the
least one (large-star and small-star), which takes about log(n) rounds for any
shape of graph. Every step is a grouped minimum and a join, so a node with
very many links is aggregated before the shuffle and never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import cut_lineage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One star step over links ``(a, b)`` with ``a > b``."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
    near = links.join(least, "a")
    moved = near.where("b > a" if larger else "b != _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved if larger else moved.unionByName(least.select("a", F.col("_least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every id in ``links`` (columns ``a``, ``b``): the smallest id it can reach.

    Links may repeat, point either way or join an id to itself; rows with a
    null end are ignored.
    """
    now = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    # a link that only joins an id to itself still names that id
    alone = links.where("a = b").select(F.col("a").alias("id")).distinct()
    state = None
    while True:
        now = cut_lineage(_star(_star(now, True).where("a > b").distinct(), False).where("a > b").distinct())
        r = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (r[0], r[1]) == state:
            break
        state = (r[0], r[1])
    rooted = now.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return rooted.unionByName(roots).unionByName(
        alone.join(rooted.unionByName(roots).select("id"), "id", "left_anti").select("id", F.col("id").alias("component")))
