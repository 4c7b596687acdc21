"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import stored


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of the edges (a, b), both long.

    In a round every node joins its smallest neighbour, and the edges are redrawn
    between the joined nodes; rounds end when no edge is left.  The component is
    one of its nodes.  Nodes should be hashes: in a chain of ordered numbers a
    round would shorten the chain by one node only.  Each round is written to
    ``folder``, so lineage stays short.
    """
    links = stored(edges.select("a", "b").filter("a <> b").distinct(), f"{folder}/links-0")
    rounds = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("to")),
                        f"{folder}/joined-{len(rounds)}")
        rounds.append(joined)
        left, right = joined.toDF("a", "to_a"), joined.toDF("b", "to_b")
        links = stored(links.join(left, "a").join(right, "b").filter("to_a <> to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            f"{folder}/links-{len(rounds)}")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("component")).filter("false")
    found = rounds[0].withColumnRenamed("to", "component")
    for joined in rounds[1:]:
        found = found.join(joined.toDF("component", "to"), "component", "left").select(
            "node", F.coalesce("to", "component").alias("component"))
    return found
