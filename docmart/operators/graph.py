"""Iterative graph algorithms as DataFrame loops: PageRank and connected components.

Both keep the graph as an edge DataFrame and run one small driver loop over rounds, never over
data. Every round is checkpointed to the shared checkpoint folder, which keeps plans short and
lets a lost executor recompute one round instead of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.session import scratch_root


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 200) -> DataFrame:
    """PageRank over weighted directed edges (src, dst, weight); returns (node, rank).

    Nodes are the endpoints of the edges. A node with no outgoing edge spreads its rank evenly
    over all nodes. Each iteration computes r'(v) = d * sum_u rank(u) w(u,v) / W(u); because ranks
    sum to one, the teleport and dangling share is then (1 - sum r') / N for every node, so one
    scalar per iteration is all that reaches the driver. Stops when the L1 change is below ``tol``.
    """
    spark = edges.sparkSession
    scratch_root(spark)
    edges = edges.checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = (edges.join(out_weight, "src")
             .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))).checkpoint()
    nodes = links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct().checkpoint()
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    for _ in range(max_iter):
        spread = (links.join(ranks.withColumnRenamed("node", "src"), "src")
                  .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        partial = (nodes.join(spread.withColumnRenamed("dst", "node"), "node", "left")
                   .select("node", (F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("_r"))).checkpoint()
        share = (1.0 - partial.agg(F.sum("_r")).first()[0]) / n
        new = partial.select("node", (F.col("_r") + F.lit(share)).alias("rank"))
        change = new.join(ranks.withColumnRenamed("rank", "_old"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = new.checkpoint()
        if change < tol:
            return ranks
    raise RuntimeError(f"ranks still change by {change} after {max_iter} iterations")


def _undirected(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Connected components of an undirected graph given as edges (src, dst): (node, component),
    the component being its smallest node. Nodes must be on at least one edge.

    Alternates the large-star and small-star rounds of Kiveris et al. (2014, "Connected
    Components in MapReduce and Beyond"), which converge in O(log^2 n) rounds. Neighbourhood
    minima are partial aggregations and star edges come from joins, so a node with very many
    neighbours is never gathered into one list.
    """
    scratch_root(edges.sparkSession)
    e = _undirected(edges.select("src", "dst")).checkpoint()
    for _ in range(max_rounds):
        # Large star: every larger neighbour v of u links to the minimum of u's closed neighbourhood.
        m = e.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
        large = (e.where(F.col("dst") > F.col("src")).join(m, "src")
                 .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
        e1 = _undirected(large).checkpoint()
        # Small star: each edge belongs to its larger end u; u and its smaller neighbours link to
        # the minimum among them.
        smaller = e1.where(F.col("dst") < F.col("src"))
        ms = smaller.groupBy("src").agg(F.min("dst").alias("m"))
        small = smaller.join(ms, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).union(
            ms.select("src", F.col("m").alias("dst")))
        e2 = _undirected(small).checkpoint()
        diff = (e2.withColumn("_new", F.lit(True)).join(e.withColumn("_old", F.lit(True)), ["src", "dst"], "full_outer")
                .where(F.col("_new").isNull() | F.col("_old").isNull()))
        done = diff.limit(1).count() == 0
        e = e2
        if done:
            break
    else:
        raise RuntimeError(f"components are not complete after {max_rounds} rounds")
    return e.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("component")).withColumnRenamed(
        "src", "node")
