"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation: every vertex starts with its own id as label; each
round a vertex takes the smallest label among itself and its neighbours,
then jumps to its label's label (pointer jumping), which shortens long
chains.  Labels converge to the smallest vertex id of each component.
Each round is a join and an aggregate on the executors; the labels are
checkpointed every round so the lineage stays one round long, and only the
count of changed labels reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.session import checkpoint_root

MAX_ROUNDS = 100


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(vertex, component) for every vertex of ``edges``; component = smallest vertex id.

    Raises an error when labels still change after ``max_rounds`` rounds.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    links = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    links = links.checkpoint(eager=True)
    labels = links.groupBy(F.col("a").alias("vertex")).agg(
        F.least(F.col("a"), F.min("b")).alias("label")).checkpoint(eager=True)
    for _ in range(max_rounds):
        offered = links.join(labels.withColumnRenamed("vertex", "b"), on="b").groupBy(
            F.col("a").alias("vertex")).agg(F.min("label").alias("offer"))
        step = labels.join(offered, on="vertex", how="left").select(
            "vertex", F.least("label", F.coalesce("offer", "label")).alias("label"))
        parents = step.select(F.col("vertex").alias("label"), F.col("label").alias("grand"))
        jumped = step.join(parents, on="label", how="left").join(
            labels.withColumnRenamed("label", "old"), on="vertex").select(
            "vertex", F.least("label", F.coalesce("grand", "label")).alias("label"), "old")
        jumped = jumped.withColumn("changed", F.col("label") != F.col("old")).drop("old").checkpoint(eager=True)
        changed = jumped.where(F.col("changed")).limit(1).count()
        labels = jumped.drop("changed")
        if changed == 0:
            return labels.select("vertex", F.col("label").alias("component"))
    raise RuntimeError(f"components still change after {max_rounds} rounds")
