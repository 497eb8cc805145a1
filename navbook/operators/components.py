"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navbook.session import written


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) with ``low``, the smallest of u and its neighbours."""
    low = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return edges.join(low, "u")


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")).alias("h")).first()
    return row.n, row.h


def components(links: DataFrame) -> DataFrame:
    """The smallest id each linked id can reach: (id, component).

    ``links`` has two columns of ids; ids without links do not appear. Alternates the
    large-star and small-star steps of Kiveris et al. (2014), which need about log n
    rounds: each id is tied to the lowest neighbour, first those above it, then
    those below, until only stars are left.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    edges = written(edges, "links")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _lowest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        tied = _lowest_neighbour(large)
        small = tied.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        edges = written(small.where("u != v").distinct(), "links")
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return stars.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
