"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.common import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for each node of ``edges``.

    ``edges`` has the columns ``a`` and ``b``. Every round hangs each node's larger
    neighbours, then its smaller ones, onto the smallest; this shortens all paths at once, so
    even long chains are stars after a few rounds. No node's neighbours are ever gathered.
    """
    graph = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "graph")
    before = None
    while True:
        both = graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        graph = staged(smaller.where("a <> b").distinct(), "graph")
        after = graph.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before:
            return graph.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                graph.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = after
