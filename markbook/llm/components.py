"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.session import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """Map each node of `edges` (a, b: bigint) to the smallest node it is connected with.

    Returns node and component. Nodes are re-hung on their smallest neighbour in turns
    from above and from below until every component is a star. Neighbour lists are
    never gathered: each turn takes a minimum per node, combined before the shuffle,
    and joins it back, so a node may have any number of neighbours. Self-loops,
    repeated edges and an empty table are fine; NULL ends are ignored.
    """
    def store(df: DataFrame, turn: int) -> DataFrame:
        return scratch.store(df.where("a <> b").distinct(), f"{name}-{turn}")

    def marks(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    turn = 0
    now = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), turn)
    before = marks(now)
    while before[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        above = (both.join(lowest, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(lowest, "a").select(F.greatest("b", "m").alias("a"),
                                               F.least("b", "m").alias("b"))
        turn += 1
        now = store(below.unionByName(lowest.withColumnRenamed("m", "b")), turn)
        after = marks(now)
        if after == before:
            break
        before = after
    return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())
