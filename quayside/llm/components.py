"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import shared_root


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for every node of ``edges`` (``a``, ``b``).

    Alternating large and small stars: each node sends its larger neighbours, then its
    smaller ones, to the smallest node around it, until every component is one star.
    The number of edges never grows. Each round is checkpointed in the shared folder, so
    plans stay short and a lost executor costs one round at most. Loops and NULLs are ignored.
    """
    shared_root(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("least").alias("root"))
        edges = small.distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.count_distinct("node")).first()
        if now == before or now[0] == now[2] and not edges.join(edges.select(F.col("node").alias("root")), "root", "left_semi").take(1):
            return edges
        before = now
