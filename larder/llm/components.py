"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.storage import read_stored, write_stored


def components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every linked node: the smallest node that links lead to.

    ``links`` has two columns of node ids; direction, repeats and links to
    oneself don't matter.  Each round ties the larger neighbours of every node
    to its smallest one, then the smaller neighbours, until each component is a
    star around its smallest node.  That takes a number of rounds that grows
    with the logarithm of the longest chain.  A node's smallest neighbour is
    found by an aggregate and joined back, so a node with very many links is
    never held in one place.  Each round is a written table; no links: no rows.
    """
    spark = links.sparkSession
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges = read_stored(spark, write_stored(edges, "links"), edges)
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        tied = _tie(both, both.where("v > u"))
        tied = _tie(tied, tied).distinct()
        edges = read_stored(spark, write_stored(tied, "links"), tied)
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state


def _tie(neighbours: DataFrame, ties: DataFrame) -> DataFrame:
    """Tie ``v`` of each ``ties`` row, and ``u`` itself, to the smallest node among ``u`` and its neighbours."""
    least = neighbours.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (ties.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .where("u > v"))
