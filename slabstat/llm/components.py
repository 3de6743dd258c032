"""Connected components of a link table, by alternating star contractions.

Each pass points the neighbours of every node at the smallest node among them,
first the larger neighbours, then the smaller ones. Links stay linear in
number, no neighbourhood is gathered in one place, and the passes needed grow
with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabstat.llm.store import written


def _towards_smallest(links: DataFrame) -> DataFrame:
    """(u, v) with v at most the smallest neighbour of u, for every u."""
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _towards_smallest(both).select("u", F.least("u", "m").alias("m"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .filter("u != v").distinct())


def _smaller(links: DataFrame) -> DataFrame:
    """Links point from the larger to the smaller node here."""
    least = _towards_smallest(links)
    pointed = links.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return pointed.unionByName(least.select("u", F.col("m").alias("v"))).filter("u != v").distinct()


def components(links: DataFrame) -> DataFrame:
    """`links` has two bigint columns, one row per link in either direction.

    Returns (node, component): the smallest node reachable, for every node that
    has a link to another node. Nulls and links of a node to itself are ignored.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    now = written(links.filter(a.isNotNull() & b.isNotNull() & (a != b))
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        now = written(_smaller(_larger(now)), "links")
