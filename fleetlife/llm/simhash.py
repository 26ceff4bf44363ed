"""Near-duplicate documents by SimHash, found with a hierarchical index in Gray order.

A document's fingerprint takes, bit by bit, the majority of its word shingles' hashes. Two documents are linked if
their fingerprints differ in few bits.

The search splits the 64 bits into blocks. Fingerprints that differ in at most d bits agree on two of d + 2 blocks, so
each distinct fingerprint is sent to one group for every pair of blocks, keyed by its bits there. Inside a group the
fingerprints are sorted by Gray rank, which puts those that share many bits side by side, and runs of them are folded
into upper nodes that hold the bits their members share. Two nodes are compared on the bits both share: too many
differences rule out all their members at once, and few enough differences on all other bits link all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm.components import connected_components, local_roots
from fleetlife.llm.tokens import ragged
from fleetlife.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

FAN_OUT = 8
#: Rows of a shuffle partition that are indexed together; groups are never cut.
INDEX_ROWS = 200_000
#: Node pairs compared in one NumPy step.
STEP_PAIRS = 1_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, or 0 if it has no word.

    Words stand between ASCII white space, and only A-Z are lower-cased. A text of fewer words than a shingle is
    one shingle. Repeated shingles count each time.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[k : k + 4096].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print): each row's fingerprint as a signed long."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, shingle_words) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": prints.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        each, "doc_id long, print long"
    )


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each unsigned 64-bit pattern in the sequence in which neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Nested nodes over grouped fingerprints in Gray order; links are only sought inside a group."""

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        order = np.lexsort((gray_rank(prints), groups))
        self.prints = prints[order]
        group = np.cumsum(np.diff(groups[order], prepend=groups[order[:1]]) != 0)
        # Each level has its nodes' first child, the bits that all members have set and those that any has set.
        self.first = [np.arange(len(prints) + 1)]
        self.every, self.any = [self.prints], [self.prints]
        while len(group) > group[-1] + 1:
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            place = np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group))))
            heads = np.flatnonzero(place % FAN_OUT == 0)
            self.first.append(np.append(heads, len(group)))
            self.every.append(np.bitwise_and.reduceat(self.every[-1], heads))
            self.any.append(np.bitwise_or.reduceat(self.any[-1], heads))
            group = group[heads]
        self.low = [np.arange(len(prints))]
        for first in self.first[1:]:
            self.low.append(self.low[-1][first[:-1]])

    def roots(self, max_distance: int) -> np.ndarray:
        """For each fingerprint of ``prints``, the first that links of at most ``max_distance`` bits reach."""
        top = np.arange(len(self.every[-1]))
        roots = np.arange(len(self.prints))
        work = [(len(self.every) - 1, top, top)]
        while work:
            level, a, b = work.pop()
            if len(a) > STEP_PAIRS:
                work += [(level, a[i : i + STEP_PAIRS], b[i : i + STEP_PAIRS]) for i in range(0, len(a), STEP_PAIRS)]
                continue
            every, any_ = self.every[level], self.any[level]
            # Bits set in all members of one node and in none of the other differ in every pair.
            least = np.bitwise_count((every[a] & ~any_[b]) | (every[b] & ~any_[a]))
            most = np.bitwise_count((any_[a] | any_[b]) & ~(every[a] & every[b]))
            close = most <= max_distance
            roots = self._link(level, a[close], b[close], roots)
            open_ = (least <= max_distance) & ~close
            if level and open_.any():
                a, b = self._unlinked(level, a[open_], b[open_], roots)
                work.append((level - 1, *self._children(level, a, b)))
        return roots

    def _members(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = np.append(self.low[level], len(self.prints))
        return ends[nodes], ends[nodes + 1]

    def _link(self, level: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Link all members of each node pair by one link to each."""
        heads, ends = self._members(level, np.concatenate([a, b]))
        hubs = np.tile(self.low[level][a], 2)
        return local_roots(len(roots), np.repeat(hubs, ends - heads), ragged(heads, ends - heads), roots)

    def _unlinked(self, level: int, a: np.ndarray, b: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leave out node pairs whose members are all linked with each other already."""
        heads = self.low[level]
        low, high = np.minimum.reduceat(roots, heads), np.maximum.reduceat(roots, heads)
        keep = (np.minimum(low[a], low[b]) != np.maximum(high[a], high[b]))
        return a[keep], b[keep]

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = self.first[level]
        step = np.arange(FAN_OUT)
        i, j = first[a][:, None, None] + step[:, None], first[b][:, None, None] + step
        inside = (i < first[a + 1][:, None, None]) & (j < first[b + 1][:, None, None])
        i, j = np.broadcast_arrays(i, j)
        # A node paired with itself needs each pair of children once.
        inside = inside & ((a != b)[:, None, None] | (i <= j))
        return i[inside], j[inside]


def block_masks(max_distance: int) -> list[int]:
    """Masks of all pairs of ``max_distance + 2`` blocks of the 64 bits."""
    edges = np.linspace(0, 64, max_distance + 3).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect every two of the distinct longs ``print`` that chains of near ones connect.

    Only enough links for that are returned, not every near pair, so a dense group gives as many rows as it has
    fingerprints.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def links(rows: pd.DataFrame) -> pd.DataFrame:
            groups = np.cumsum((rows[["at", "key"]].diff() != 0).any(axis=1).to_numpy())
            size = np.bincount(groups)
            rows, groups = rows[size[groups] > 1], groups[size[groups] > 1]
            if rows.empty:
                return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
            index = GrayIndex(groups, rows["print"].to_numpy().view(np.uint64))
            roots = index.roots(max_distance)
            linked = roots != np.arange(len(roots))
            prints = index.prints.view(np.int64)
            return pd.DataFrame({"a": prints[linked], "b": prints[roots[linked]]})

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= INDEX_ROWS:
                rows = pd.concat(held, ignore_index=True)
                last = (rows[["at", "key"]] == rows[["at", "key"]].iloc[-1]).all(axis=1)
                if not last.all():
                    yield links(rows[~last])
                held = [rows[last]]
        if held:
            yield links(pd.concat(held, ignore_index=True))

    signed = np.array(block_masks(max_distance), np.uint64).view(np.int64).tolist()
    keys = F.array(*(F.struct(F.lit(i).alias("at"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)))
    return (
        prints.select("print", F.inline(keys))
        .repartition("at", "key")
        .sortWithinPartitions("at", "key")
        .mapInPandas(search, "a long, b long")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, print, component_id): the smallest doc_id that links of at most ``max_distance`` bits reach.

    ``docs`` has doc_id and text. Null, empty and blank texts have fingerprint 0 and are linked like others. Rows
    with a null doc_id take part, but give a group no name; a group of only such rows has a null component_id.
    """
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprints(docs, shingle_words).checkpoint()
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(near_links(first.select("print"), max_distance)).withColumnRenamed("node", "print")
    linked = first.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(linked.join(names, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its group of near-duplicates, once each.

    Rows with a null doc_id cannot be told apart; they all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(docs.columns)
    return named.unionByName(docs.where(F.col("doc_id").isNull()))


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
