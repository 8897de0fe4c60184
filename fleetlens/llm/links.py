"""What links between things connect: within a task and over whole tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.common_keys import join_per_key
from fleetlens.session import cut_lineage


def smallest_reached(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` items, the smallest item its links reach."""
    root = np.arange(size)
    while True:
        smaller = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, smaller)
        np.minimum.at(new, right, smaller)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """For every node of the links (a, b) the smallest node of its component: (node, root).

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its smallest one, then its smaller neighbours. Each round reads the last one's
    links from the checkpoint folder. A node may have any number of links.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    edges = cut_lineage(links)
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a")).toDF("node", "next")
        least = cut_lineage(both.groupBy("node").agg(
            F.least("node", F.min("next")).alias("least"), F.count_if(F.col("next") > F.col("node")).alias("larger")))
        larger = (join_per_key(both.where("next > node"), least, ["node"], "larger")
                  .select(F.col("next").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        edges = cut_lineage(
            smaller.select("a", F.col("least").alias("b"))
            .union(smaller.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
