"""Connected components of a graph given as links, computed by joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (a, b): the smallest id it is linked to by any path.

    Each turn moves every node's larger neighbours, then its smaller ones, to
    the smallest neighbour, until all links point at the smallest id of their
    component.  Minima are aggregated before the shuffle and stored, so a node
    with very many links is an ordinary skewed join, which Spark splits.
    """
    links = work.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _fingerprint(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = work.store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = work.store(larger)
        lowest = work.store(larger.groupBy("a").agg(F.min("b").alias("m")))
        moved = larger.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        after = work.store(moved.select("l.*").where("a <> b").distinct())
        work.drop(links, least, larger, lowest)
        links, before, state = after, state, _fingerprint(after)
        if state == before:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
