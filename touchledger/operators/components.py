"""Connected components of a graph given as a table of edges.

The alternating star method: a *large star* step hangs every neighbour above
a node onto the smallest node of its neighbourhood, a *small star* step does
the same with the neighbours below.  The edge table never grows, a chain of n
nodes halves with every pair of steps, and the loop ends when the edges stop
changing, so there is no limit on rounds.  Every round ends in a reliable
checkpoint: lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.sources.sinks import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low"))
    lowest = lowest.select("src", F.least("src", "low").alias("low"))
    above = both.where(F.col("dst") > F.col("src"))
    return above.join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger node to the smaller one, as the large star leaves them."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(lowest, "src").where(F.col("dst") != F.col("low"))
    return moved.select(F.col("dst").alias("src"), F.col("low").alias("dst")).unionByName(
        lowest.select("src", F.col("low").alias("dst"))
    )


def _state(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)")).alias("h")
    ).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``edges`` holds ``src`` and ``dst`` of one orderable type; direction,
    repeats, self-loops and rows with a null end don't matter.  ``component``
    is the smallest node reachable.  Nodes without a link are not returned.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    before = _state(edges)
    while before[0]:
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
