"""Connected components of a link table by alternating star contractions.

Each step hangs every node below the least id it can see and drops links that
are no longer needed, so the table never grows and long chains shorten
geometrically.  Both halves are an aggregate with a map-side step and a join
against its one row per node, which Spark can split when a node is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.common import saved


def _hang_larger(links: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the least id around that node."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """A node and its neighbours below it are linked to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    below = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return below.union(least).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for each node of ``links`` (two id columns): the smallest id reachable from it.

    Nulls and links of a node to itself are ignored.  Nodes without links are
    not in the result.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    now = saved(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), (a != b).alias("real")).where("real").select("high", "low").distinct(), "components")
    size = None
    while True:
        then, size = size, now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if size == then or not size[0]:
            break
        now = saved(_hang_smaller(_hang_larger(now)), "components")
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(now.select("low", "low").distinct())
