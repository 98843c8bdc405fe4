"""Connected components of an undirected graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every ``node`` with the smallest node of its connected component.

    ``nodes`` has the column ``node``, ``edges`` the columns ``a`` and ``b`` (of
    the same type; every end must be in ``nodes``).  Each round a node takes the
    smallest label among itself and its neighbours, and then the label of that
    label.  The second step doubles the distance a label travels, so a path of
    n nodes settles in about log2(n) rounds.

    The neighbours' labels are combined on the map side, so a hub with millions
    of edges is reduced per task, and adaptive execution splits the skewed join
    partitions.  Every round's labels go to the shared checkpoint folder: the
    lineage stays one round long and a lost executor costs one round at most.
    A graph that has not settled after ``max_rounds`` raises an error; labels
    are never returned unfinished.
    """
    checkpoint_dir(nodes.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = nodes.select("node", F.col("node").alias("label"))
    for _ in range(max_rounds):
        nothing = F.lit(None).cast(labels.schema["label"].dataType)
        own = labels.select("node", "label", F.col("label").alias("own"))
        offers = (both.join(labels.withColumnRenamed("node", "a"), "a")
                  .select(F.col("b").alias("node"), "label", nothing.alias("own")))
        # One aggregation gives the new label and, next to it, the old one, so
        # the convergence test needs no further join.
        hooked = (own.unionByName(offers).groupBy("node")
                  .agg(F.min("label").alias("label"), F.max("own").alias("own")))
        updated = hooked.checkpoint()
        if updated.where(F.col("label") < F.col("own")).limit(1).count() == 0:
            return updated.select("node", "label")
        parents = updated.select(F.col("node").alias("parent"), F.col("label").alias("root"))
        labels = (updated.join(parents, updated["label"] == parents["parent"])
                  .select("node", F.col("root").alias("label")).checkpoint())
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
