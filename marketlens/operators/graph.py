"""Iterative graph algorithms on edge DataFrames.

Each iteration is a join of edges with the current vertex values and a grouped reduce;
vertex values are checkpointed into the session's reliable checkpoint folder every round,
so lineage stays short and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir, kept_partitioning

MAX_ROUNDS = 100_000


def undirected_adjacency(pairs: DataFrame) -> DataFrame:
    """(src, dst) in both directions from undirected (a, b) pairs, without self-loops."""
    p = pairs.where(F.col("a") != F.col("b"))
    return (p.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(p.select(F.col("b").alias("src"), F.col("a").alias("dst")))
            .distinct())


def connected_components(adjacency: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id of the node's component.

    Min-label propagation with pointer jumping: every round each node takes the smallest
    label among itself and its neighbours, then the label of its label. Labels only
    decrease and always name a member of the component, so the loop ends exactly when every
    node holds its component's minimum.
    """
    spark = adjacency.sparkSession
    ensure_checkpoint_dir(spark)
    adj = adjacency.checkpoint(eager=True)
    labels = (adj.groupBy(F.col("src").alias("node"))
              .agg(F.least(F.col("src"), F.min("dst")).alias("label"))
              .checkpoint(eager=True))
    for _ in range(MAX_ROUNDS):
        spread = adj.join(labels.select(F.col("node").alias("src"), "label"), "src").select(
            F.col("dst").alias("node"), "label")
        merged = labels.unionByName(spread).groupBy("node").agg(F.min("label").alias("label"))
        hop = merged.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = (merged.join(hop, "label", "left")
                  .select("node", F.least(F.col("label"), F.coalesce("hop", F.col("label")))
                          .alias("label"))
                  .checkpoint(eager=True))
        changed = (jumped.join(labels.select("node", F.col("label").alias("old")), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError("connected components did not converge")


def dealt_graph(edges: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(name, node), (node, out) and (src, dst): the numbered nodes of ``edges``, their numbers of
    outgoing links, and the links by number; the last two are dealt by node and src."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = (edges.select(F.col("src").alias("name"))
             .unionByName(edges.select(F.col("dst").alias("name"))).distinct()
             .withColumn("node", F.monotonically_increasing_id()).checkpoint(eager=True))
    src, dst = (names.select(F.col("name").alias(end), F.col("node").alias(f"{end}_node"))
                for end in ("src", "dst"))
    with kept_partitioning(spark):
        links = (edges.join(src, "src").join(dst, "dst")
                 .select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"))
                 .repartition(parts, "src").checkpoint(eager=True))
        outdeg = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out"))
        graph = (names.select("node").join(outdeg, "node", "left").fillna(0, ["out"])
                 .repartition(parts, "node").checkpoint(eager=True))
    return names, graph, links


def rank_round(graph: DataFrame, links: DataFrame, values: DataFrame, base: float, damping: float) -> DataFrame:
    """(node, out, y) after one more round of PageRank. Of a dealt graph only the received sums move."""
    senders = values.where(F.col("out") > 0).select(
        F.col("node").alias("src"), (F.col("y") / F.col("out")).alias("share"))
    incoming = (links.join(senders, "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("incoming")))
    return graph.join(incoming, "node", "left").select(
        "node", "out", (F.lit(base) + damping * F.coalesce("incoming", F.lit(0.0))).alias("y"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
             rounds_per_job: int = 5) -> DataFrame:
    """(node, rank) for the directed graph ``edges(src, dst)`` (distinct, no self-loops).

    The ranks solve rank(v) = (1 - d) / N + d * (sum of rank(u) / outdeg(u) over links
    u -> v + D / N), with D the rank held by nodes without outgoing links; they sum to 1.
    The D / N term is the same for every node, so the solution is proportional to the
    solution y of y(v) = (1 - d) / N + d * sum of y(u) / outdeg(u), and the ranks are y
    divided by its total. Iterating y needs no global value per round, so several rounds
    run in one Spark job; after each block of ``rounds_per_job`` rounds the values are
    written to the reliable checkpoint folder (cutting lineage; the round before it is only
    cached for the comparison) and the largest relative
    change of the block's last round is measured. The loop stops when that change is at
    most ``tolerance``; the remaining error is then about tolerance * d / (1 - d).

    Nodes are numbered, and links and nodes are dealt by these numbers once, so that a round
    moves nothing but the sums that nodes receive.
    """
    names, graph, links = dealt_graph(edges)
    n = graph.count()
    base = (1.0 - damping) / n

    values = graph.select("node", "out", F.lit(1.0 / n).alias("y"))
    for _ in range(MAX_ROUNDS // rounds_per_job):
        for _ in range(rounds_per_job - 1):
            values = rank_round(graph, links, values, base, damping)
        before = values.persist()
        values = rank_round(graph, links, before, base, damping).checkpoint(eager=True)
        worst = (values.join(before.select("node", F.col("y").alias("old")), "node")
                 .agg(F.max(F.abs(F.col("y") - F.col("old")) / F.col("y"))).first()[0])
        before.unpersist()
        if worst is None or worst <= tolerance:
            total = values.agg(F.sum("y")).first()[0]
            return values.join(names, "node").select(
                F.col("name").alias("node"), (F.col("y") / F.lit(total)).alias("rank"))
    raise RuntimeError("pagerank did not converge")
