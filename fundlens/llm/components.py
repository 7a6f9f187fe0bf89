"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.sources.store import materialize


def component_of(links: DataFrame) -> DataFrame:
    """The smallest node (``component``) that each linked ``node`` can reach over ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its
    neighbours with larger numbers to its smallest neighbour, then does the
    same with those that have smaller numbers. Chains shrink by about half
    each time and no node ever gathers its neighbours in one place. Each
    round's links are written out, so a lost executor costs no earlier round.
    """
    links = links.select("a", "b")
    state = materialize(links.where("a <> b"), "components")
    before = None
    while True:
        ways = state.union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = ways.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        # Now every link leads from a larger node ``a`` to a smaller one ``b``.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("low").alias("y")), F.struct(F.col("b").alias("x"), F.col("low").alias("y")))).alias("p"))
        state = materialize(small.select(F.col("p.x").alias("a"), F.col("p.y").alias("b")).where("a <> b").distinct(), "components")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(state.select(F.col("b"), F.col("b")).distinct())
        before = now
