"""Connected components, within one task and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.sinks import stable


def local_components(n: int, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The smallest entry reachable from each of ``n`` entries over the links ``u``-``v``."""
    first = np.arange(n)
    while True:
        a, b = first[u], first[v]
        if (a == b).all():
            return first
        low = np.minimum(a, b)
        np.minimum.at(first, a, low)
        np.minimum.at(first, b, low)
        while (first[first] != first).any():
            first = first[first]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (u, v long): root is its component's smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are
    tied to its smallest neighbour, then its smaller neighbours are. The number of
    rounds grows with the logarithm of the longest chain, the links never multiply,
    and a node with very many neighbours is only ever aggregated or joined. Each
    round is checkpointed, so a lost executor costs one round at most.
    """
    edges = stable(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if summary == before or not summary[0]:
            break
        before = summary
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        edges = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
        edges = edges.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")) \
            .select("e.u", "e.v").where("u <> v").distinct()
        edges = stable(edges)
    return edges.groupBy("u").agg(F.min("v").alias("root")).withColumnRenamed("u", "node") \
        .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
