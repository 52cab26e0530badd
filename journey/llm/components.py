"""Connected components of an edge table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey.llm.common import written


def _hang(edges: DataFrame) -> DataFrame:
    """Connect each ``child`` and its parents to the smallest of those parents."""
    least = edges.groupBy("child").agg(F.min("parent").alias("least"))
    moved = edges.join(least, "child").where("parent != least").select(F.col("parent").alias("child"), "least")
    return moved.unionByName(least).select("child", F.col("least").alias("parent")).distinct()


def _lift(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to the smallest node around it."""
    both = edges.select(F.col("child").alias("node"), F.col("parent").alias("near")).unionByName(
        edges.select(F.col("parent").alias("node"), F.col("child").alias("near"))
    )
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    larger = both.where("near > node").join(least, "node")
    return larger.select(F.col("near").alias("child"), F.col("least").alias("parent")).distinct()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root``: for every node of an edge, the smallest node that it is connected to.

    Alternates the two steps of star contraction until every component is a star around its smallest
    node. Each step keeps at most as many edges as there were, so a node with very many neighbours
    costs no more than its edges, and long chains shorten by a constant factor a step. Every state is
    written to the shared folder. Edges with a null end and loops are ignored; an empty table gives
    an empty result.
    """
    edges = written(
        edges.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "edges",
    )
    state = None
    while True:
        # Two equal counts, sums and hash sums in a row: the table of edges no longer changes.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("child").alias("node"), F.col("parent").alias("root")).unionByName(
                edges.select(F.col("parent").alias("node"), F.col("parent").alias("root")).distinct()
            )
        state = now
        edges = written(_hang(_lift(edges)), "edges")
