"""Connected components of a team graph, as iterated DataFrame joins.

The graph is contracted until no link is left.  In each round every node merges
into the node that comes first, in an order drawn anew for the round, among
itself and its neighbours; links between merged nodes vanish and parallel ones
become one.  The random order makes the nodes fall by a constant share a round
whatever their ids, also along chains, so rounds grow with the logarithm of the
graph and each costs less than the one before.  Each round is checkpointed to
the session's checkpoint folder so lineage stays short and a lost executor only
repeats the current round.

Labels number as many as the nodes, so every join asks for a merge: a broadcast
would gather them in the Spark driver, once more each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame, keys: list[str] | None = None,
                         max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its component.

    nodes: (*keys, node); edges: (*keys, src, dst), taken as undirected.  Nodes
    and edges with different keys never meet, so one call labels the
    components of many independent graphs (one per key) at once.
    """
    keys = keys or []
    links = _both_ways(edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()), keys)
    merged = (nodes.select(*keys, "node").where(F.col("node").isNotNull()).distinct()
              .withColumn("into", F.col("node"))).checkpoint()
    for turn in range(max_rounds):
        if links.isEmpty():
            least = merged.groupBy(*keys, "into").agg(F.min("node").alias("label"))
            return merged.join(least.hint("merge"), [*keys, "into"]).select(*keys, "node", "label")

        def place(node: str):
            return F.struct(F.xxhash64(F.lit(turn), F.col(node)).alias("drawn"), F.col(node).alias("id"))

        first = (links.groupBy(*keys, "src").agg(F.min(place("dst")).alias("near"))
                 .select(*keys, "src", F.least("near", place("src"))["id"].alias("to")).checkpoint())
        half = links.join(first.hint("merge"), [*keys, "src"]).select(*keys, F.col("to").alias("dst"), F.col("dst").alias("src"))
        links = _both_ways(half.join(first.hint("merge"), [*keys, "src"]).select(*keys, F.col("to").alias("src"), "dst"), keys)
        merged = (merged.join(first.withColumnRenamed("src", "into").hint("merge"), [*keys, "into"], "left")
                  .select(*keys, "node", F.coalesce("to", "into").alias("into")).checkpoint())
    raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")


def _both_ways(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct links of different nodes, each from both of its ends."""
    ends = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return edges.where(F.col("src") != F.col("dst")).select(*keys, F.inline(ends)).distinct().checkpoint()


def component_sizes(labels: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or []
    sizes = labels.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes.hint("merge"), [*keys, "label"])
