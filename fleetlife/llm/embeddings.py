"""Near-duplicate embeddings: all pairs above a cosine threshold, by dual traversal of cover trees.

Vectors are scaled to length 1, where a cosine is a distance. Blocks of vectors become cover trees: nested levels of
nodes whose radii halve, each centred on one of its vectors. To link two blocks, pairs of nodes are compared from the top
down. If the centres are too far apart for the nodes' radii, no member can be linked; if they are close enough, all
members are, and are counted without being listed. Only the pairs in between are opened.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm.components import connected_components, local_roots
from fleetlife.llm.tokens import ragged
from fleetlife.session import checkpoint_root

LEAST_COSINE = 0.95
RADII = (1.0, 0.5, 0.25, 0.125, 0.0625)
BLOCK_ROWS = 8192
#: Rounding allowance of the distance bounds; a pair this close to the threshold is decided by its own cosine.
MARGIN = 1e-6
STEP_PAIRS = 200_000
#: Nodes of a level are compared in groups of like radius, so that one bound serves a whole group.
RADIUS_GROUPS = (1e-6, *RADII[::-1])


def cover(x: np.ndarray, radius: float) -> np.ndarray:
    """For each unit vector, the number of a centre within ``radius``; centres are further apart than that."""
    least = 1 - radius**2 / 2
    label = np.full(len(x), -1)
    centres = np.empty(0, int)
    for i in range(0, len(x), 512):
        part = np.arange(i, min(i + 512, len(x)))
        if len(centres):
            near = x[part] @ x[centres].T
            best = near.argmax(1)
            known = near[np.arange(len(part)), best] >= least
            label[part[known]] = centres[best[known]]
            part = part[~known]
        near = x[part] @ x[part].T >= least
        for k, at in enumerate(part):
            if label[at] < 0:
                label[part[near[k] & (label[part] < 0)]] = at
                label[at] = at
                centres = np.append(centres, at)
    return label


class CoverTree:
    """Levels of nodes over ``x``, whose rows are reordered so that each node's members are one run, centre first."""

    def __init__(self, x: np.ndarray):
        levels = [np.zeros(len(x), int)]
        # Single precision may choose other centres, but the radii are measured in double precision below.
        single = x.astype(np.float32)
        for radius in RADII:
            label = np.arange(len(x))
            order = np.argsort(levels[-1], kind="stable")
            for members in np.split(order, np.flatnonzero(np.diff(levels[-1][order])) + 1):
                if len(members) > 1:
                    # The parent's centre comes first, so it is a centre again.
                    members = np.sort(members)
                    members = np.append(levels[-1][members[0]], members[members != levels[-1][members[0]]])
                    label[members] = members[cover(single[members], radius)]
            levels.append(label)
        levels.append(np.arange(len(x)))
        keys = [key for a, b in zip(levels, levels[1:], strict=False) for key in (a != b, b)]
        self.order = np.lexsort(keys[::-1])
        self.x, self.single = x[self.order], single[self.order]
        heads = [np.flatnonzero(np.diff(level[self.order], prepend=-1)) for level in levels]
        self.heads = [np.append(head, len(x)) for head in heads]
        self.first = [np.searchsorted(b, a) for a, b in zip(self.heads, self.heads[1:], strict=False)]
        self.radius = []
        for head in heads:
            centre = np.repeat(head, np.diff(np.append(head, len(x))))
            self.radius.append(np.maximum.reduceat(distance(np.einsum("ij,ij->i", self.x, self.x[centre])), head))


def distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def link_blocks(a: CoverTree, b: CoverTree, weight_a: np.ndarray, weight_b: np.ndarray, least: float) -> tuple:
    """(links of a's rows, links of b's rows, roots): weights linked to each row, and components over both.

    ``a`` and ``b`` may be the same tree; each row is then linked with itself too. Roots number a's rows first.
    """
    n, reach = len(a.x), float(distance(np.float64(least)))
    same = a is b
    # Links of a whole run of rows are added at its ends and summed up at the end.
    to_a, to_b = np.zeros(n + 1), np.zeros(len(b.x) + 1)
    sum_a, sum_b = np.append(0, np.cumsum(weight_a)), np.append(0, np.cumsum(weight_b))
    roots = np.arange(n + (0 if same else len(b.x)))
    shift = 0 if same else n
    i, j = (x.ravel() for x in np.meshgrid(np.arange(len(a.heads[0]) - 1), np.arange(len(b.heads[0]) - 1), indexing="ij"))
    work: list[tuple[int, np.ndarray, np.ndarray]] = [(0, i, j)]
    last = len(a.heads) - 1
    while work:
        level, i, j = work.pop()
        if len(i) > STEP_PAIRS:
            work += [(level, i[k : k + STEP_PAIRS], j[k : k + STEP_PAIRS]) for k in range(0, len(i), STEP_PAIRS)]
            continue
        cosine = np.einsum("ij,ij->i", a.x[a.heads[level][i]], b.x[b.heads[level][j]])
        apart, spread = distance(cosine), a.radius[level][i] + b.radius[level][j]
        linked = cosine >= least if level == last else apart + spread < reach - MARGIN
        if linked.any():
            p, q = i[linked], j[linked]
            a0, a1, b0, b1 = a.heads[level][p], a.heads[level][p + 1], b.heads[level][q], b.heads[level][q + 1]
            np.add.at(to_a, a0, sum_b[b1] - sum_b[b0])
            np.add.at(to_a, a1, sum_b[b0] - sum_b[b1])
            np.add.at(to_b, b0, sum_a[a1] - sum_a[a0])
            np.add.at(to_b, b1, sum_a[a0] - sum_a[a1])
            hubs = np.concatenate([np.repeat(a0, a1 - a0), np.repeat(a0, b1 - b0)])
            roots = local_roots(len(roots), hubs, np.append(ragged(a0, a1 - a0), ragged(b0, b1 - b0) + shift), roots)
        open_ = ~linked & (apart - spread <= reach + MARGIN)
        if level < last and open_.any():
            work += _open(level, a, b, i[open_], j[open_], reach)
    return np.cumsum(to_a[:-1]), np.cumsum(to_b[:-1]), roots


def _open(level: int, a: CoverTree, b: CoverTree, i: np.ndarray, j: np.ndarray, reach: float) -> list:
    """Children pairs of node pairs. Large pairs are compared by matrix product, and only near children returned.

    The product is in single precision, with room for its rounding; what it lets pass is measured again when opened.
    """
    a0, a1, b0, b1 = a.first[level][i], a.first[level][i + 1], b.first[level][j], b.first[level][j + 1]
    pairs = (a1 - a0) * (b1 - b0)
    large = pairs > 4096
    out = []
    for p, q, r, s in zip(a0[large], a1[large], b0[large], b1[large], strict=True):
        room = (a.x.shape[1] + 4) * np.finfo(np.float32).eps
        group = np.digitize(b.radius[level + 1][r:s], RADIUS_GROUPS)
        for theirs in (np.flatnonzero(group == g) + r for g in np.unique(group)):
            vectors = b.single[b.heads[level + 1][theirs]].T
            widest = reach + MARGIN + b.radius[level + 1][theirs].max()
            for k in range(p, q, 1024):
                stop = min(k + 1024, q)
                least = 1 - (widest + a.radius[level + 1][k:stop]) ** 2 / 2 - room
                cosine = a.single[a.heads[level + 1][k:stop]] @ vectors
                i, j = np.divmod(np.flatnonzero(cosine >= least.astype(np.float32)[:, None]), len(theirs))
                near = distance(cosine[i, j] + room)
                near = near - a.radius[level + 1][i + k] - b.radius[level + 1][theirs[j]] <= reach + MARGIN
                out.append((level + 1, i[near] + k, theirs[j[near]]))
    small = np.flatnonzero(~large)
    place = ragged(np.zeros(len(small), int), pairs[small])
    owner = np.repeat(small, pairs[small])
    width = (b1 - b0)[owner]
    out.append((level + 1, a0[owner] + place // width, b0[owner] + place % width))
    return [x for x in out if len(x[1])]


def unit_rows(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding).

    Equal vectors are compared once and counted as often as they occur. Vectors that are null, empty, zero or hold a null
    or non-finite number have no links, and neither have rows without a vec_id. Vectors are compared with those of
    their own length. Rows that share a vec_id are one node.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("x"))
    bad = F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("vec_id").isNotNull() & ~bad & F.exists("x", lambda v: v != 0)
    valid = rows.where(usable)
    nodes = valid.groupBy("x").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")).checkpoint()
    blocks = max(1, -(-nodes.count() // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")
    # Each two blocks meet once, as do the two halves of a block.
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = nodes.withColumns({"size": F.size("x"), "own": block}).withColumn("other", other)
    met = met.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        parts = [rows[rows["own"] == k].sort_values("node") for k in ([low] if low == high else [low, high])]
        parts = [x for x in parts if len(x)]
        if len(parts) < 1 + (low != high):
            return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
        trees = [CoverTree(unit_rows(x["x"])) for x in parts]
        weights = [x["weight"].to_numpy()[t.order] for x, t in zip(parts, trees, strict=True)]
        one, two, roots = link_blocks(trees[0], trees[-1], weights[0], weights[-1], least_cosine)
        node = np.concatenate([x["node"].to_numpy()[t.order] for x, t in zip(parts, trees, strict=True)])
        links = one if low == high else np.append(one, two)
        found = pd.DataFrame({"node": node, "links": np.rint(links).astype("int64"), "root": node[roots]})
        return found[found["links"] > 0]

    found = met.groupBy("size", "low", "high").applyInPandas(link, "node long, links long, root long").checkpoint()
    counts = found.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    # A component is named after its smallest vec_id; a node is the smallest of its equal vectors.
    of = valid.join(nodes, "x").select("vec_id", "node").join(counts, "node").join(roots, "node")
    of = of.groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("root").alias("root"))
    return rows.select("vec_id").join(of, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")
    )


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the first of each group is kept."""
    found = near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
