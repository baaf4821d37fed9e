"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.session import materialize

#: Links (about 150 bytes each in Python) that one task may solve alone; more are first reduced by rounds over all tasks.
TASK_LINKS = 500_000


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a digest of all of them; equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``node`` and ``root`` (the smallest node that links reach) for every node in columns ``a`` and ``b``.

    At most ``task_links`` links are solved in one task.  With more, each round first hangs a node's larger
    neighbours, then its smaller ones, on the smallest of them all, until every component is a star or few enough
    links are left.  The number of rounds grows with the logarithm of the longest path.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state, before = _state(edges), None
    while state != before and state[0] > task_links:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low")))
                                                .alias("e")).select("e.a", F.col("e.low").alias("b")).where("a != b").distinct())
        edges, before = materialize(small), state
        state = _state(edges)
    if state != before:
        edges = edges.coalesce(1).mapInPandas(_stars, edges.schema)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every node but the smallest of its component, with that smallest node."""
    above = {}

    def top(node):
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"], strict=True):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    found = [(node, root) for node in above if (root := top(node)) != node]
    yield pd.DataFrame(found, columns=["a", "b"])
