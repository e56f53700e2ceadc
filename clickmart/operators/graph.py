"""Iterative graph algorithms as rounds of DataFrame joins and aggregations.

Every round is a join plus a map-side combined aggregation, so a vertex
with a huge number of edges (a hot transaction id, a popular page) is
reduced inside each task before the shuffle. Lineage is cut with
``checkpoint()`` into the session's checkpoint directory, so long loops
neither grow their plans without bound nor lose progress when an executor
goes away.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.sources.io import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` over a bipartite edge list ``(vertex, link)``.

    Vertices sharing a link, directly or transitively, get the least vertex
    id of their component. Labels flow vertex -> link -> vertex by ``min``
    each round until no label changes; the number of rounds follows the
    graph's diameter, with no cap.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select("vertex", "link").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    labels = e.select("vertex").distinct().withColumn("component", F.col("vertex")).checkpoint()
    while True:
        link_min = e.join(labels, "vertex").groupBy("link").agg(F.min("component").alias("lc"))
        proposed = e.join(link_min, "link").groupBy("vertex").agg(F.min("lc").alias("pc"))
        nxt = (
            labels.join(proposed, "vertex", "left")
            .select(
                "vertex",
                F.least("component", F.coalesce("pc", "component")).alias("component"),
                (F.col("pc") < F.col("component")).alias("_moved"),
            )
            .checkpoint()
        )
        moved = nxt.where(F.col("_moved")).limit(1).count()
        labels = nxt.drop("_moved")
        if moved == 0:
            break
    e.unpersist()
    return labels


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, rounds_per_check: int = 10
) -> DataFrame:
    """``(node, rank)`` for a weighted directed edge list ``(src, dst, weight)``.

    Ranks solve ``r = (1 - d)/N + d * (sum of r(q) * w(q, p) / out(q) + dangling / N)``
    with ranks summing to 1; dangling nodes spread their rank evenly. Power
    iteration materialises every round (each round reads the previous ranks
    twice, so an unmaterialised chain would double in size per round) and
    stops when the L1 change over ``rounds_per_check`` rounds falls below
    ``tol``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("src", "dst", "weight").checkpoint()
    nodes = (
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    ).checkpoint()
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = (
        edges.join(out, "src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    sinks = nodes.join(out.withColumnRenamed("src", "node"), "node", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    base = (1.0 - damping) / n
    while True:
        current = ranks
        for _ in range(rounds_per_check):
            contrib = (
                links.join(current.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
            )
            dangling = current.join(sinks, "node", "left_semi").agg(F.sum("rank").alias("_d"))
            current = (
                nodes.join(contrib, "node", "left")
                .join(F.broadcast(dangling), how="inner", on=F.lit(True))
                .select(
                    "node",
                    (
                        F.lit(base)
                        + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.coalesce("_d", F.lit(0.0)) / F.lit(n))
                    ).alias("rank"),
                )
                .checkpoint()
            )
        change = (
            current.join(ranks.withColumnRenamed("rank", "_old"), "node")
            .agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("c"))
            .first()["c"]
        )
        ranks = current
        if change is None or change < tol:
            break
    links.unpersist()
    sinks.unpersist()
    return ranks
