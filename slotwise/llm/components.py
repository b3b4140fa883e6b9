"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.session import work_dir


def _by_smallest_neighbour(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours of each node ``u`` on the smallest node next to it, or on itself if that is smaller."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    hung = edges.join(smallest, "u")
    if larger_only:
        hung = hung.where(F.col("v") > F.col("u"))
    links = hung.select(F.col("v").alias("u"), F.col("low").alias("v"))
    if not larger_only:
        links = links.union(smallest.select("u", F.col("low").alias("v")))
    return links.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (u, v) to the smallest node of its component: (node, root).

    Alternating star contraction: each round first hangs larger neighbours,
    then smaller ones, on the smallest neighbour, until every component is a
    star around its smallest node. It needs few rounds even for long chains.
    Neighbourhoods are reduced to minima before they are shuffled and joined
    back, so no task gathers a popular node's links. Each round is a checkpoint
    in the shared folder, so a lost executor costs no earlier round.
    """
    work_dir(edges.sparkSession)
    edges = (edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _by_smallest_neighbour(both, larger_only=True)
        edges = _by_smallest_neighbour(stars, larger_only=False).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        roots.select("node", F.col("node").alias("root")))
