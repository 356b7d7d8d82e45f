"""Connected components of a graph given as links, by repeated star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.documents import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, its smallest node, for every node of ``links`` (a, b).

    In a large step each node hands its larger neighbours to its smallest one;
    in a small step it hands on its smaller neighbours and itself. Paths shrink
    by half or so each time, until every node hangs on the smallest of its
    component. Each round is a written table.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())
        before = state
        links = stored(_small_step(_large_step(links)), "links")


def _large_step(links: DataFrame) -> DataFrame:
    """Larger neighbours of each node now link to the smallest neighbour, or the node itself."""
    least = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
    return links.join(least, "low", "left").select("high", F.coalesce("least", "low").alias("low"))


def _small_step(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours now link to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(least.select("high", "least")).distinct()
