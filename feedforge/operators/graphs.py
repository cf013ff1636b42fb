"""Iterative graph algorithms as DataFrame loops.

Both algorithms keep the graph as edge and vertex DataFrames, run one
join plus aggregation per step and cut the lineage with ``checkpoint()``
(reliable, in the cluster's shared checkpoint folder) every few steps.
Each step reads the previous vertex values once, so plans grow
linearly between cuts, and a lost executor recomputes at most those
steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


PAGES_PER_PARTITION = 50_000


def _cut(df: DataFrame, step: int, every: int) -> DataFrame:
    if step % every == 0:
        return df.checkpoint(eager=True)
    return df.cache()


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
    steps_per_check: int = 5,
    checkpoint_every: int = 2,
) -> DataFrame:
    """Weighted PageRank of ``edges(src, dst, weight)``.

    Out-edges are followed in proportion to their weight, pages without
    out-edges spread their rank evenly over all pages, and teleportation
    is uniform. Because the dangling mass is spread like the teleport
    vector, the result is the solution of ``x = d·M·x + (1-d)/n`` with
    dangling columns left empty, scaled to sum 1; so a step needs no
    global sum and several steps run in one job. Stops when the L1
    change of the last step in a block is below ``tol``, and raises an
    error when ``max_iter`` steps don't get there. Returns
    ``(page, rank)``.
    """
    ensure_checkpoint_dir(spark)
    e = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))
    out_w = e.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    norm = e.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"), F.lit(False).alias("self"))
    nodes = e.select(F.col("src").alias("page")).union(e.select(F.col("dst").alias("page"))).distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("page", F.lit(0.0).alias("rank"))
    # a zero-weight self row per page keeps every page in the result and
    # carries its previous value through the same join
    # partitioned by source once, so each step's join reads it in place; an
    # explicit partition count is not coalesced later, so it follows the size
    parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), n // PAGES_PER_PARTITION + 1))
    steps = (
        norm.unionByName(
            nodes.select(F.col("page").alias("src"), F.col("page").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("self"))
        )
        .repartition(parts, "src")
        .checkpoint(eager=True)
    )
    base = F.lit((1.0 - damping) / n)
    x = nodes.select("page", F.lit(1.0 / n).alias("rank"))
    done, block = 0, 0
    while done < max_iter:
        for _ in range(steps_per_check):
            joined = steps.join(x.select(F.col("page").alias("src"), "rank"), "src")
            x = joined.groupBy(F.col("dst").alias("page")).agg(
                (base + F.lit(damping) * F.sum(F.col("p") * F.col("rank"))).alias("rank"),
                F.max(F.when(F.col("self"), F.col("rank"))).alias("old"),
            )
            done += 1
        block += 1
        x = _cut(x, block, checkpoint_every)
        delta = x.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0] or 0.0
        x = x.select("page", "rank")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {done} steps; allow more with max_iter")
    total = x.agg(F.sum("rank")).first()[0]
    return x.select("page", (F.col("rank") / F.lit(total)).alias("rank"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges(a, b)``: ``(node, root)`` for every node
    that has an edge to another, with the least node of its component.

    Alternates two steps that keep components as they are: link every
    node's larger neighbours to its least neighbour, then its smaller ones.
    Paths shorten by a constant factor each time, so long chains take few
    rounds. Runs until every edge points to a root.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    e = linked(edges.select("a", "b")).checkpoint()
    while True:
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = linked(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        new = linked(small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))).checkpoint()
        # done when each node has one edge and no node that others point to has one
        twice = new.groupBy("a").count().filter("count > 1").select("a")
        if twice.unionByName(new.select(F.col("b").alias("a")).join(new.select("a"), "a", "left_semi")).isEmpty():
            break
        e = new
    roots = new.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return new.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph ``edges(left, right)``.

    Every left and right node gets the least right-node id of its
    component as ``label`` (null when its component has no right node:
    a left node without edges). Returns ``(side, node, label)`` with
    side 'left' or 'right'."""
    ensure_checkpoint_dir(edges.sparkSession)
    # right nodes sort first, so that a component's least node is its least right node
    node = lambda side, c: F.concat(F.lit("0" if side == "right" else "1"), F.col(c))
    pairs = edges.filter("left is not null and right is not null").select(node("left", "left").alias("a"), node("right", "right").alias("b"))
    found = components(pairs).select(
        F.when(F.col("node").startswith("0"), "right").otherwise("left").alias("side"), F.expr("substring(node, 2)").alias("node"), F.expr("substring(root, 2)").alias("label")
    )
    lefts = edges.select(F.lit("left").alias("side"), F.col("left").alias("node")).distinct()
    alone = lefts.join(found, ["side", "node"], "left_anti").withColumn("label", F.lit(None).cast("string"))
    return found.unionByName(alone)
