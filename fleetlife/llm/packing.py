"""Packing documents into token sequences of a fixed size by linear grouping and best fit.

Only the number of pieces of each length matters for a packing, so the plan is made on a histogram with one count per
length, whatever the size of the corpus. Long pieces are sorted into groups of equal number and rounded up to their
group's largest length. That leaves few sizes, for which column generation finds the best mix of configurations (which
sizes share a sequence). The actual pieces then take the places of the rounded ones, and short pieces fill the gaps,
longest first, each where it leaves the least room. The plan says which ranks of a length go where.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.llm.tokens import worker_encoder, crc32_of, default_tokenizer_path, encode_documents
from fleetlife.session import checkpoint_root

SEQUENCE_TOKENS = 1024
GROUPS = 300
#: Pieces longer than this share of a sequence count as large.
LARGE_SHARE = 0.45


@dataclass
class Bins:
    """``count`` sequences with the same contents: (length, times) in order, and ``free`` tokens left."""

    count: int
    free: int
    contents: list[tuple[int, int]] = field(default_factory=list)

    def add(self, length: int, times: int, count: int) -> Bins:
        return replace(self, count=count, free=self.free - length * times, contents=[*self.contents, (length, times)])


def group_sizes(counts: dict[int, int], groups: int) -> list[tuple[int, dict[int, int]]]:
    """Cut lengths, longest first, into groups of about equal number: (largest length, counts of its lengths)."""
    quota = -(-sum(counts.values()) // groups)
    found: list[tuple[int, dict[int, int]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                found.append((length, {}))
                room = quota
            taken = min(left, room)
            found[-1][1][length] = taken
            left, room = left - taken, room - taken
    return found


def best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """The multiset of sizes with the highest total value that fits (an unbounded knapsack)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        totals = best[room - sizes[fits]] + values[fits]
        top = int(totals.argmax())
        best[room], choice[room] = max((totals[top], fits[top]), (best[room - 1], -1))
    taken, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            taken[choice[room]] += 1
            room -= sizes[choice[room]]
    return taken


def configurations(sizes: np.ndarray, needed: np.ndarray, capacity: int, rounds: int = 400) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often to use each, from the linear programme's basic solution, rounded down.

    At most one configuration per size is used, so rounding leaves few pieces over.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(rounds):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        entering = best_configuration(sizes, prices, capacity)
        if prices @ entering <= 1 + 1e-9:
            break
        amounts, change = np.linalg.solve(basis, np.column_stack([needed, entering])).T
        ratios = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratios.argmin())] = entering
    amounts = np.linalg.solve(basis, needed)
    return [(basis[:, i].astype(int), int(x + 1e-6)) for i, x in enumerate(amounts) if x >= 1 - 1e-6]


def plan_bins(counts: dict[int, int], capacity: int, groups: int = GROUPS, large_share: float = LARGE_SHARE) -> list[Bins]:
    """Sequences for ``counts`` pieces of each length from 1 to ``capacity``."""
    left = {length: n for length, n in counts.items() if n}
    bins: list[Bins] = []
    large = {length: n for length, n in left.items() if capacity * large_share < length < capacity}
    if large:
        grouped = group_sizes(large, groups)
        # Groups that share their largest length are one size.
        stock: dict[int, dict[int, int]] = {}
        for size, lengths in grouped:
            for length, n in lengths.items():
                of = stock.setdefault(size, {})
                of[length] = of.get(length, 0) + n
        sizes = np.array(sorted(stock, reverse=True))
        needed = np.array([sum(stock[int(x)].values()) for x in sizes], float)
        for taken, times in configurations(sizes, needed, capacity):
            found = [Bins(times, capacity)]
            for size, slots in zip(sizes.tolist(), taken, strict=True):
                for _ in range(slots):
                    found = _fill_slot(found, stock[size], left)
            bins += found
    for length in sorted(left, reverse=True):
        bins = _best_fit(bins, length, left[length], capacity)
    return bins


def _fill_slot(bins: list[Bins], stock: dict[int, int], left: dict[int, int]) -> list[Bins]:
    """Give each sequence one actual piece of a group, longest first; without one it keeps the room."""
    out = []
    for same in bins:
        while same.count and stock:
            length = max(stock)
            n = min(same.count, stock[length])
            out.append(same.add(length, 1, n))
            same = replace(same, count=same.count - n)
            left[length] -= n
            stock[length] -= n
            if not stock[length]:
                del stock[length]
        if same.count:
            out.append(same)
    return out


def _best_fit(bins: list[Bins], length: int, n: int, capacity: int) -> list[Bins]:
    """Place n pieces of a length where they leave the least room, and in new sequences when nothing has room."""
    bins = sorted(bins, key=lambda x: x.free)
    out = []
    for same in bins:
        times = same.free // length
        if not n or not times:
            out.append(same)
            continue
        full = min(same.count, n // times)
        if full:
            out.append(same.add(length, times, full))
            n -= full * times
        rest = same.count - full
        if rest and n:
            out.append(same.add(length, n, 1))
            rest, n = rest - 1, 0
        if rest:
            out.append(replace(same, count=rest))
    if n:
        return out + _best_fit([Bins(-(-n // (capacity // length)), capacity)], length, n, capacity)
    return out


def placements(bins: list[Bins]) -> pd.DataFrame:
    """Per length, which ranks (from 0) go to which sequences: ``times`` in each, from ``offset`` on."""
    rows, used, first = [], {}, 0
    for same in bins:
        offset = 0
        for length, times in same.contents:
            rank = used.get(length, 0)
            rows.append((length, rank, times, first, offset))
            used[length] = rank + times * same.count
            offset += length * times
        first += same.count
    return pd.DataFrame(rows, columns=["length", "rank", "times", "sequence", "offset"]).sort_values(["length", "rank"])


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents of more than ``capacity`` tokens are cut, others whole.

    A cut document's first piece takes the odd rest, all others are full. A null text counts as empty.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode_documents(encoder, batch["text"]), strict=True):
                edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    rows.append((doc_id, k, a, b - a, crc32_of(ids[a:b])))
            found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield found.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` from 1 to ``capacity``.

    Pieces of one length are ranked inside each partition first, and the partitions' counts give the ranks before
    them, so a very common length is never gathered in one task. An empty table stays empty.
    """
    checkpoint_root(pieces.sparkSession)
    # After the checkpoint a row's partition and place no longer change.
    pieces = pieces.checkpoint().withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id())
    counts = pieces.groupBy("length", "_part").count().checkpoint()
    totals = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = placements(plan_bins(totals, capacity))
    starts = plan["length"].to_numpy(np.int64) << 44 | plan["rank"].to_numpy(np.int64)
    rank, times, sequence, offset = (plan[x].to_numpy(np.int64) for x in ("rank", "times", "sequence", "offset"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.searchsorted(starts, batch["length"].to_numpy() << 44 | batch["_rank"].to_numpy(), side="right") - 1
            beyond = batch["_rank"].to_numpy() - rank[at]
            batch["sequence_id"] = sequence[at] + beyond // times[at]
            batch["offset"] = offset[at] + beyond % times[at] * batch["length"].to_numpy()
            yield batch.drop(columns="_rank")

    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_at"))
    ranked = pieces.withColumn("_inside", inside).join(earlier, ["length", "_part"])
    columns = [x for x in pieces.columns if x not in ("_part", "_at")]
    rows = ranked.select(*columns, (F.col("_before") + F.col("_inside") - 1).alias("_rank"))
    schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in rows.schema if x.name != "_rank")
    return rows.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut all documents (doc_id, text) and pack the pieces."""
    return pack_pieces(cut_documents(docs, tokenizer, capacity), capacity)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sequence and place of every piece of every document."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer_path())
