"""Connected components of a link table, and of links inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.session import checkpoint_root


def local_roots(n: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """For nodes 0..n-1, the smallest node that links ``a[i] - b[i]`` reach; ``roots`` holds earlier results."""
    roots = np.arange(n) if roots is None else roots.copy()
    while len(a):
        x, y = roots[a], roots[b]
        open_ = x != y
        if not open_.any():
            break
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long): root is the smallest node that links reach.

    Each round points a node's larger neighbours at its smallest neighbour, then its smaller ones; the number of
    rounds grows with the logarithm of a component's size. Minima are combined before the shuffle and joined
    back, so a node with very many links is split like any skewed join key. Each round is checkpointed, so a lost
    executor costs one round at most. Nodes linked only to themselves are their own root.
    """
    checkpoint_root(links.sparkSession)
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # Links point from the larger node to the smaller one.
    edges = (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = (
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b")))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root")
    )
