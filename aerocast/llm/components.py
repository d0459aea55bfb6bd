"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.session import cut_lineage


def _nearest(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("u").agg(F.min("v").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = links.union(links.select("v", "u"))
    least = _nearest(both).select("u", F.least("u", "least").alias("least"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest one."""
    least = _nearest(links)
    moved = links.join(least, "u").where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(least.select("u", F.col("least").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node ``u`` but the smallest of its component, with that
    smallest node as ``root``.

    ``links`` has two columns of longs; direction, repeats and links of a node
    to itself don't matter.  Each round is kept in the checkpoint folder, and
    the number of rounds grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    current = cut_lineage(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    )
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            return current.withColumnRenamed("v", "root")
        state = seen
        current = cut_lineage(_small_star(_large_star(current).distinct()).distinct())
