"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (a, b); nodes share a root if links connect them.

    In each round a node joins its least neighbour, by an order drawn anew, and
    links between joined groups go on to the next round.  The number of groups
    falls by a constant factor each time, so the rounds grow with its logarithm.
    """
    names, turn = None, 0
    while True:
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("o"), F.col(c).alias("node"))
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stored(
            both.groupBy("a").agg(F.min(order("b")).alias("least"))
            .select(F.col("a").alias("node"), F.least("least", order("a"))["node"].alias("root")), "groups")
        # Stored each round: else the plan, which the driver holds, would double with every use.
        names = joined if names is None else stored(names.withColumnRenamed("root", "was").join(
            joined.select(F.col("node").alias("was"), F.col("root").alias("now")), "was", "left").select(
            "node", F.coalesce("now", "was").alias("root")), "roots")
        to = lambda c: joined.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}"))
        links = stored(
            links.join(to("a"), "a").join(to("b"), "b").where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "links")
        turn += 1
        if links.isEmpty():
            return names
