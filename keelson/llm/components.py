"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.text import stored
from keelson.operators.joins import join_groups


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; root is its component's least node.

    Alternates two steps until nothing changes. First every node hands its larger
    neighbours to its least one; then every node points itself and its smaller neighbours
    to the least. Each step is a minimum per node and a join, so a node with very many
    edges is never gathered, and each result is stored, so lost executors cost one step.
    """
    edges = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "edges"
    )
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.xxhash64("lo", "hi"))).first()
        if mark == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()
            )
        before = mark
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(edges.select("lo", "hi"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        handed = (
            join_groups(both, least, ["node"])
            .where("other > node")
            .select(F.col("other").alias("hi"), F.least("node", "least").alias("lo"))
            .distinct()
        )
        lowest = handed.groupBy("hi").agg(F.min("lo").alias("least"))
        pointed = join_groups(handed, lowest, ["hi"]).select(F.explode(F.array(F.struct("hi", F.col("least").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("e"))
        edges = stored(pointed.select("e.*").where("hi != lo").distinct(), "edges")
