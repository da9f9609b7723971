"""Connected components of a graph of links, as a loop of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadito.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b): rows of node and component, its least node.

    Nodes take the least component among their neighbours, then that node's own component, which
    halves the distance left in each turn. Every turn is written to the shared folder, so a
    lost executor costs no earlier turn. A node with very many links only adds rows to a join
    that Spark may split and to minima that are combined before the shuffle.
    Links may repeat, run both ways or join a node to itself; those with a null are left out.
    """
    links = links.where("a is not null and b is not null").select("a", "b")
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    state = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")),
        "components",
    )
    while True:
        of = state.select(F.col("node").alias("b"), F.col("component").alias("near"))
        least = both.join(of, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        least = state.join(least, "node").withColumn("next", F.least("component", "near"))
        jump = state.select(F.col("node").alias("next"), F.col("component").alias("further"))
        turn = least.join(jump, "next").select("node", F.least("next", "further").alias("next"), "component")
        turn = stored(turn, "components")
        state = turn.select("node", F.col("next").alias("component"))
        if turn.where("next < component").isEmpty():
            return state
