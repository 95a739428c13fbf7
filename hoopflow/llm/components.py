"""Connected groups of linked ids, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopflow.llm.tables import written


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with `m`, the smallest of u and all its neighbours."""
    smallest = edges.groupBy(F.col("u").alias("u_min")).agg(F.least(F.first("u"), F.min("v")).alias("m"))
    return edges.join(smallest, F.col("u") == F.col("u_min"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b), one row (node, root) per linked id, root being the smallest id it reaches.

    Each round rewires every id to the smallest id near it, so long chains shrink
    quickly. Rounds are written to shared storage and stop when nothing changes.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        starred = _with_smallest(larger)
        smaller = starred.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            starred.select("u", F.col("m").alias("v"))
        )
        edges = written(smaller.where("u <> v").distinct())
