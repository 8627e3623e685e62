"""Connected components of a graph given as an edge table, without collecting it anywhere.

Random contraction: each round gives every vertex a fresh pseudo-random rank and merges it into its
lowest-ranked neighbour (or itself); edges are rewritten to the merged vertices and repeated ones
dropped.  A constant share of the vertices disappears in each round on average, whatever the shape of
the graph, so the number of rounds is logarithmic.  Minima are combined before the shuffle, so a vertex
with very many edges does no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.common import save_table


def _ranked(vertex: str, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), vertex).alias("rank"), F.col(vertex).alias("vertex"))


def components(edges: DataFrame) -> DataFrame:
    """Map every vertex of ``edges`` (columns ``a`` and ``b``) to a member of its component.

    Returns ``vertex`` and ``component``: equal for two vertices exactly if they are connected.  Edges
    may repeat, point either way or loop; edges with a NULL end are ignored.  No edges: no rows."""
    known = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    both = save_table(known.union(known.select("b", "a")).distinct(), "components-edges")
    found = both.select(F.col("a").alias("vertex"), F.col("a").alias("component")).distinct()
    live, seed = both.where("a <> b"), 0
    while not live.isEmpty():
        seed += 1
        lowest = live.groupBy("a").agg(F.min(_ranked("b", seed)).alias("_low"))
        target = F.least("_low", _ranked("a", seed)).getField("vertex")
        merged = save_table(lowest.select(F.col("a").alias("_from"), target.alias("_to")), "components-merged")
        left = live.join(merged, F.col("a") == F.col("_from")).select(F.col("_to").alias("a"), "b")
        moved = left.join(merged, F.col("b") == F.col("_from")).select("a", F.col("_to").alias("b"))
        live = save_table(moved.where("a <> b").distinct(), "components-edges")
        found = found.join(merged, F.col("component") == F.col("_from"), "left").select(
            "vertex", F.coalesce("_to", "component").alias("component")
        )
    return found
