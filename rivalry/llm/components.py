"""Connected components of a graph held in a table, by alternating star contractions.

Every step replaces edges by edges to a smaller neighbour and is written to the
shared folder, so neither lineage nor a large component piles up in one task.
Steps end as soon as every component is a star around its least node, which the
least neighbours show that the next step would need anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivalry.session import materialize


def _to_least(near: DataFrame, least: DataFrame) -> DataFrame:
    """Links each neighbour ``v`` of a node ``u`` to the least node around ``u``."""
    # ``least`` is a written table, so the join is free to split the neighbours of a node that has very many.
    return near.join(least.select("u", "low"), "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of an edge table ``(u, v)``, as a written table; a component is named by its least node.

    Edges may repeat and point either way; edges from a node to itself and
    edges with a null end are ignored.  An empty table gives an empty result.
    """
    edges = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct())
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # In a star, the centre has larger neighbours only, and every other node has the centre only.
        done = (F.col("low") > F.col("u")) | (F.col("low") == F.col("high"))
        around = both.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high"))
        least = materialize(around.select("u", F.least("u", "low").alias("low"), (~done).alias("open")))
        if not least.agg(F.max("open")).first()[0]:
            return least.select(F.col("u").alias("node"), F.col("low").alias("component"))
        larger = materialize(_to_least(edges.select(F.col("v").alias("u"), F.col("u").alias("v")), least))
        least = materialize(larger.groupBy("u").agg(F.min("v").alias("low")))
        edges = materialize(_to_least(larger, least).union(least).distinct())
