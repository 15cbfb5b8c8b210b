"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelens.llm.common import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b) that has a link to
    another node; the component is its smallest node.

    Alternating large-star and small-star steps: each links a node's
    neighbours to the smallest one, so that paths shorten by about half in
    every round and a component ends as a star around its smallest node.
    Links with a null end are ignored."""
    links = links.where("a is not null and b is not null and a <> b")
    edges = write_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        state = tuple(edges.select(F.count("*"), F.expr(
            "bit_xor(xxhash64(a, b))"), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 32)))).first())
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b")).distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
            .alias("e")).select("e.a", "e.b")
        edges = write_table(small.where("a <> b").distinct(), "links")
