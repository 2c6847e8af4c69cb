"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.llm.tables import stored


def _toward_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node of its neighbourhood.

    With ``both_ways`` the larger neighbours move, otherwise the smaller ones
    and the node itself.
    """
    pairs = links.select("u", "v")
    if both_ways:
        pairs = pairs.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = pairs.join(least, "u")
    if both_ways:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node that isn't its own root.

    ``links`` has two columns of numbers, ``u`` > ``v``, without nulls.  Every
    round draws neighbours to the smallest node near them, first the larger
    and then the smaller ones, until only stars remain; the number of rounds
    grows with the logarithm of the largest component.  Each round is written
    to the shared folder.  Both steps use grouped minimums and joins, so a
    node with very many links is spread over tasks.
    """
    links = stored(links.distinct(), "components")
    before = None
    while True:
        links = stored(_toward_smallest(_toward_smallest(links, True), False), "components")
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
