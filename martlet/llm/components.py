"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.scratch import Scratch


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The smallest node that each node of `edges` (a, b) reaches: node, component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until
    every node hangs directly on its smallest one, which takes about as many
    rounds as the logarithm of the longest path.  The edges never outnumber those
    given, and each round is written to the shared folder.  Nodes without an edge
    to another node are not listed.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = scratch.table(links, f"{name}-0")
    state, turn = _state(links), 0
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("link")
        )
        turn += 1
        links = scratch.table(
            small.select("link.a", F.col("link.least").alias("b")).filter("a <> b").distinct(), f"{name}-{turn}"
        )
        scratch.drop(f"{name}-{turn - 1}")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
