"""Connected components of a large graph, as iterated DataFrame joins.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) converges in O(log^2 n) rounds
whatever the graph's diameter, where plain minimum-label passing needs as many
rounds as the longest path. Each round is a few aggregations and joins; the
edge set is written every round to the shared checkpoint folder, so
lineage stays short and a lost executor only repeats one round.

Optional ``by`` columns run independent graphs side by side (for example one
per threshold): vertices and edges are keyed by ``(by..., id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfold.session import discard, materialize


def _large_star(edges: DataFrame, by: list[str]) -> DataFrame:
    both = edges.select(*by, F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(*by, F.col("dst").alias("u"), F.col("src").alias("v")))
    smallest = both.groupBy(*by, "u").agg(F.min("v").alias("mv"))
    smallest = smallest.select(*by, "u", F.least("u", "mv").alias("m"))
    return (both.join(smallest, on=[*by, "u"]).where(F.col("v") > F.col("u"))
            .select(*by, F.col("v").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame, by: list[str]) -> DataFrame:
    directed = edges.select(*by, F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    smallest = directed.groupBy(*by, "u").agg(F.min("v").alias("m"))
    moved = (directed.join(smallest, on=[*by, "u"])
             .where(F.col("v") != F.col("m"))
             .select(*by, F.col("v").alias("src"), F.col("m").alias("dst")))
    to_center = smallest.select(*by, F.col("u").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(to_center).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "unique_id",
                         by: list[str] | None = None, max_rounds: int = 60,
                         checkpoint: bool = True) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has ``by`` columns and ``id_col``; ``edges`` has ``by`` columns,
    ``src`` and ``dst`` (undirected; self-loops and repeats are ignored). Every
    vertex appears once in the output with ``cluster_id``; a vertex without
    edges is its own cluster. Raises if ``max_rounds`` is reached.
    """
    by = list(by or [])
    current = (edges.where(F.col("src") != F.col("dst"))
               .select(*by, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
               .distinct())
    current = materialize(current, "edges") if checkpoint else current.cache()
    current_edges = current.count()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current, by), by)
        nxt = materialize(nxt, "edges") if checkpoint else nxt.cache()
        nxt_edges = nxt.count()
        settled = nxt_edges == current_edges and nxt.exceptAll(current).isEmpty()
        if checkpoint:
            discard(current)
        current, current_edges = nxt, nxt_edges
        if settled:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = (current.select(*by, F.col("src").alias("v"), F.col("dst").alias("c"))
              .unionByName(current.select(*by, F.col("dst").alias("v"), F.col("dst").alias("c")))
              .groupBy(*by, "v").agg(F.min("c").alias("cluster_id")))
    return (vertices.select(*by, id_col)
            .join(labels.withColumnRenamed("v", id_col), on=[*by, id_col], how="left")
            .select(*by, id_col, F.coalesce("cluster_id", F.col(id_col)).alias("cluster_id")))
