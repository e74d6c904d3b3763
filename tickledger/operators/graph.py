"""Wallet graphs built from detected transfers: clusters and reachability.

Both are iterative DataFrame jobs: each round is a join and an aggregation over
the edge list, and each round's result is checkpointed so the plan does not grow
with the number of rounds and a lost executor only replays the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickledger.session import ensure_checkpoint_dir


def transfer_edges(sides: DataFrame) -> DataFrame:
    """Directed (src, dst) wallet edges of pairs whose both wallets are known, deduplicated."""
    return (sides.filter(F.col("wallet_out").isNotNull() & F.col("wallet_in").isNotNull())
            .select(F.col("wallet_out").alias("src"), F.col("wallet_in").alias("dst")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component (undirected).

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its label.
    Jumping shortens chains quickly, so the rounds grow with the log of the
    component diameter rather than the diameter.  Returns (node, cluster).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
            .filter(F.col("a") != F.col("b")).distinct()).checkpoint(eager=True)
    labels = (both.groupBy("a").agg(F.min("b").alias("m"))
              .select(F.col("a").alias("node"), F.least("a", "m").alias("label"))).checkpoint(eager=True)
    while True:
        via_neighbours = (both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b")
                          .groupBy("a").agg(F.min("nl").alias("nl")))
        # each row carries its label from the start of the round, so the change test needs no join
        step = (labels.join(via_neighbours, labels.node == via_neighbours.a, "left")
                .select("node", F.least("label", F.coalesce("nl", "label")).alias("label"),
                        F.col("label").alias("old")))
        jumped = (step.alias("s").join(step.select(F.col("node").alias("n2"), F.col("label").alias("l2")),
                                       F.col("s.label") == F.col("n2"), "left")
                  .select("node", F.least("label", F.coalesce("l2", "label")).alias("label"), "old"))
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("cluster"))


def clusters(edges: DataFrame) -> DataFrame:
    """Per wallet on an edge: its cluster (smallest wallet id of the component) and the cluster size."""
    labels = connected_components(edges)
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster").select(F.col("node").alias("wallet_id"), "cluster", "size")


def reachable(edges: DataFrame, source: str, max_hops: int = 3) -> DataFrame:
    """Wallets reachable from ``source`` along directed edges in 1..max_hops, with the fewest hops.

    Breadth-first: each hop joins the frontier with the edges and keeps wallets not
    reached before, so every wallet is expanded once.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint(eager=True)
    frontier = spark.createDataFrame([(source,)], "wallet_id string")
    seen = frontier.withColumn("hops", F.lit(0))
    for hop in range(1, max_hops + 1):
        nxt = (frontier.join(edges, frontier.wallet_id == edges.src).select(F.col("dst").alias("wallet_id"))
               .distinct().join(seen.select("wallet_id"), "wallet_id", "left_anti"))
        nxt = nxt.checkpoint(eager=True)
        seen = seen.unionByName(nxt.withColumn("hops", F.lit(hop)))
        frontier = nxt
    return seen.filter(F.col("hops") > 0).select("wallet_id", F.col("hops").cast("int"))
