"""Graph jobs over the grid: regions of busy cells and flow importance of cells.

Both are iterative DataFrame jobs.  Every iteration is a join and a grouped aggregate
on edge and node tables; lineage is cut in the shared checkpoint folder so that a
lost executor recomputes at most a few iterations.  Only convergence scalars reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewire.session import cut_lineage

CELLS_PER_ROW = 250


def grid_neighbour_edges(cells: DataFrame, cell_col: str = "cell") -> DataFrame:
    """Edges (hi, lo) between cells that share a side on the grid.

    x = cell rem 250 and y = cell div 250 (truncating); neighbours differ by one in x
    with equal y, or by one in y with equal x.  Found by equi-joins on (x, y), so the
    cost is linear in the number of cells.
    """
    xy = cells.select(F.col(cell_col).alias("c"),
                      (F.col(cell_col) % CELLS_PER_ROW).alias("x"),
                      F.expr(f"({cell_col} - {cell_col} % {CELLS_PER_ROW}) div {CELLS_PER_ROW}")
                      .alias("y"))
    right = xy.select(F.col("c").alias("c2"), (F.col("x") - 1).alias("x"), "y")
    below = xy.select(F.col("c").alias("c2"), "x", (F.col("y") - 1).alias("y"))
    e1 = xy.join(right, ["x", "y"]).select("c", "c2")
    e2 = xy.join(below, ["x", "y"]).select("c", "c2")
    edges = e1.unionByName(e2)
    return edges.select(F.greatest("c", "c2").alias("hi"), F.least("c", "c2").alias("lo")) \
        .filter(F.col("hi") != F.col("lo")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = edges.join(low, edges["lo"] == low["u"]).select(F.col("hi"), F.col("m").alias("lo"))
    return out.filter(F.col("hi") != F.col("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = edges.join(low, "hi")
    a = joined.select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    b = low.select(F.col("hi"), F.col("m").alias("lo"))
    out = a.unionByName(b).filter(F.col("hi") != F.col("lo"))
    return out.select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every upper end has one edge and that edge points at a root.

    A star forest is left unchanged by both star steps, so it is the final labelling.
    A node with two lower neighbours still joins two stars, even if both are roots.
    """
    inner = edges.join(edges.select(F.col("hi").alias("lo")), "lo", "left_semi").select("hi")
    forked = edges.groupBy("hi").agg(F.count("*").alias("n")).filter("n > 1").select("hi")
    return inner.unionByName(forked).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "cell",
                         max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) turn each component into a star
    around its smallest node in O(log^2 n) rounds.  ``edges`` has columns (hi, lo) with
    hi > lo.  Raises an error if the labels have not settled after ``max_rounds``.
    """
    current = cut_lineage(edges.select("hi", "lo").distinct())
    rounds = 0
    while not _is_star_forest(current):
        if rounds == max_rounds:
            raise RuntimeError(f"components not settled after {max_rounds} rounds")
        current = cut_lineage(_small_star(_large_star(current)))
        rounds += 1
    labels = current.select(F.col("hi").alias("_n"), F.col("lo").alias("_label"))
    out = nodes.join(labels, nodes[node_col] == labels["_n"], "left")
    return out.withColumn("component", F.coalesce("_label", F.col(node_col))).drop("_n", "_label")


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 3e-7,
              max_iter: int = 1000, block: int = 10) -> DataFrame:
    """Stationary ranks (sum 1) of a weighted directed graph with uniform teleport.

    ``edges`` has columns (src, dst, w).  The mass of nodes without out-edges is spread
    over all nodes.  With that rule the ranks are the normalised solution of
    x = (1 - d) / N + d * P^T x, where P holds the out-edge probabilities, so the
    iteration needs no global sum per step: each step is one join and one grouped sum,
    steps are chained ``block`` at a time and cut from their lineage, and the ranks are
    normalised once at the end.  Iteration stops when the largest relative change over
    a block falls below ``tol``; a block shrinks the change by about damping^block
    (0.2 for ten steps), so the remaining error is about a quarter of the last change:
    the default keeps every rank well within 1e-6 of the fixed point, relative.

    Transition probabilities and ranks are hash-partitioned on the node id once, so a
    step joins them without moving either and shuffles only the flow.
    """
    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    probs = cut_lineage(edges.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("out")).alias("p")).repartition(parts, "src"))
    nodes = cut_lineage(edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))).distinct().repartition(parts, "node"))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node int, rank double")
    teleport = (1 - damping) / n
    # A zero-probability self-link per node makes every node appear in each step's
    # grouped sum, so a step is one join and one aggregate, with no join back to nodes.
    links = cut_lineage(probs.unionByName(
        nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                     F.lit(0.0).alias("p"))).repartition(parts, "src"))
    x = cut_lineage(nodes.select("node", F.lit(1.0 / n).alias("x")))
    done, change = 0, None
    while change is None or change >= tol:
        if done >= max_iter:
            raise RuntimeError(f"ranks still change by {change} after {done} steps")
        nxt = x
        for _ in range(block):
            nxt = (links.join(nxt.select(F.col("node").alias("src"), F.col("x").alias("r")), "src")
                   .groupBy("dst").agg(F.sum(F.col("r") * F.col("p")).alias("flow"))
                   .select(F.col("dst").alias("node"),
                           (F.lit(teleport) + damping * F.col("flow")).alias("x")))
        nxt = cut_lineage(nxt)
        done += block
        change = (nxt.join(x.select("node", F.col("x").alias("old")), "node")
                  .agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x"))).first()[0])
        x = nxt
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
