import random

from pyspark.sql import functions as F

from scoutbook.operators import graph


def test_long_chain_settles_in_few_rounds(spark):
    # Chains of 400 nodes in falling, rising and mixed order, and one node without links.
    mixed = list(range(2000, 2400))
    random.Random(5).shuffle(mixed)
    chains = [list(range(0, 400)), list(range(1399, 999, -1)), mixed]
    edges = spark.createDataFrame([(a, b) for c in chains for a, b in zip(c, c[1:])], "src long, dst long")
    nodes = spark.createDataFrame([(n,) for c in chains + [[5000]] for n in c], "node long")
    got = graph.connected_components(nodes, edges, max_rounds=16)
    assert {tuple(r) for r in got.collect()} == {(n, min(c)) for c in chains + [[5000]] for n in c}


def test_labels_are_never_broadcast(spark):
    nodes = spark.range(100).select(F.col("id").alias("node"))
    labels = graph.connected_components(nodes, nodes.select(F.col("node").alias("src"), (F.col("node") % 7).alias("dst")))
    plan = graph.component_sizes(labels)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
