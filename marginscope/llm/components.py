"""Connected components of a large graph, by rounds of Spark joins.

Each round replaces links by links to the smallest neighbour, first for larger
neighbours and then for smaller ones, which halves the depth of long chains and
never adds links.  When a round changes nothing, every node is linked to the
smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with ``links`` (columns ``u`` and ``v``, long).

    Returns ``node`` and ``component`` (its smallest node) for every node that
    has a link to another; nodes without one are components of their own.
    Repeated, reversed and self links are fine.  Needs ``spark.checkpoint.dir``.
    """
    edges = (
        links.filter("u <> v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = _smallest_neighbour(both).withColumn("m", F.least("u", "m"))
        larger = both.join(nearest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = _smallest_neighbour(larger)
        smaller = larger.join(nearest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.unionByName(nearest.withColumnRenamed("m", "v")).distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
