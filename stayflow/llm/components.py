"""Connected components of a link table, by alternating star operations.

Each step sends every node's neighbours to the smallest one it knows; the
number of steps grows with the logarithm of the longest chain.  A node's
minimum is found by a partial aggregation and joined back, so a node with
very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.session import persist_shared


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) for each node in `links` (columns `a`, `b`).

    Links may repeat, run either way or join a node to itself; NULL ends are
    ignored.  Without links the result is empty.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u is not null and v is not null and u <> v")
    edges, before = persist_shared(edges.distinct()), None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = persist_shared(_small_star(_large_star(both)))
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _large_star(both: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.join(least, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
