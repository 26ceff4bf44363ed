"""Token shards compressed by Re-Pair grammars, with random access to any range of tokens.

A shard holds the ids of consecutive documents. Frequent pairs of neighbouring ids are replaced by new symbols, again
and again, and each new symbol stands for a rule of two earlier ones. The shard stores the rules, the number of tokens
that each rule expands to, and the remaining symbols, so a reader finds the symbols of a document by their expansion
lengths and expands only those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.llm.tokens import worker_encoder, crc32_of, default_tokenizer_path, encode_documents
from fleetlife.session import scratch_path

SHARD_TOKENS = 1_000_000
#: A pair must occur this often to earn a rule, and at least half as often as the round's most frequent pairs.
LEAST_COUNT = 24
ROUNDS = 6
#: Pairs are first counted by a hash of this many bits.
HASH_BITS = 20

SHARD_COLUMNS = (
    "partition int, start long, doc_ids array<long>, lengths array<long>, base long, "
    "left binary, right binary, sizes binary, symbols binary"
)


def maybe_frequent(pairs: np.ndarray, least: int) -> np.ndarray:
    """Places of all pairs that occur at least ``least`` times, and of few others.

    Pairs are counted by a hash first, which is much cheaper than sorting them all.
    """
    hashed = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    return np.flatnonzero(np.bincount(hashed, minlength=1 << HASH_BITS)[hashed] >= least)


def frequent_pairs(pairs: np.ndarray, least: int) -> np.ndarray:
    """Sorted pair codes that occur at least ``least`` times."""
    ordered = np.sort(pairs)
    heads = np.flatnonzero(np.diff(ordered, prepend=ordered[:1] ^ np.uint64(1)))
    counts = np.diff(np.append(heads, len(ordered)))
    return ordered[heads[counts >= least]]


@dataclass
class Grammar:
    """Symbols under ``base`` are token ids; symbol ``base + i`` stands for ``left[i]`` and then ``right[i]``."""

    base: int
    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, rounds: int = ROUNDS, least_count: int = LEAST_COUNT) -> Grammar:
        """Compress ids in rounds; each round gives a rule to every frequent pair of the symbols then left.

        The first ``rounds`` lower the threshold step by step; the last one is repeated until no frequent pair is left.
        """
        symbols = ids.astype(np.uint64)
        base = int(ids.max()) + 1 if len(ids) else 0
        left, right = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        n_rules = 0
        while len(symbols) > 1:
            # The most frequent pairs come first, as later rules then build on them.
            rounds = max(rounds - 1, 0)
            least = least_count << 2 * rounds
            pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
            at = maybe_frequent(pairs, least)
            pairs = pairs[at]
            chosen = frequent_pairs(pairs, least)
            if not len(chosen):
                if rounds:
                    continue
                break
            rule = np.searchsorted(chosen, pairs)
            hit = chosen[np.minimum(rule, len(chosen) - 1)] == pairs
            # Of hits that overlap in a row, every other one is replaced.
            at, rule = at[hit], rule[hit]
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            at, rule = at[place % 2 == 0], rule[place % 2 == 0]
            symbols[at] = np.uint64(base + n_rules) + rule.astype(np.uint64)
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols = symbols[keep]
            left.append(chosen >> np.uint64(32))
            right.append(chosen & np.uint64(0xFFFFFFFF))
            n_rules += len(chosen)
        sizes = np.ones(base + n_rules, np.uint32)
        done = base
        for a, b in zip(left, right, strict=True):
            sizes[done : done + len(a)] = sizes[a] + sizes[b]
            done += len(a)
        kind = np.uint16 if base + n_rules <= 1 << 16 else np.uint32
        a, b = np.concatenate(left).astype(kind), np.concatenate(right).astype(kind)
        return cls(base, a, b, sizes[base:], symbols.astype(kind))

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """Token ids that the symbols stand for."""
        symbols = symbols.astype(np.int64)
        while (rules := symbols >= self.base).any():
            at = np.flatnonzero(rules) + np.arange(rules.sum())
            opened = np.repeat(symbols, 1 + rules)
            number = symbols[rules] - self.base
            opened[at], opened[at + 1] = self.left[number], self.right[number]
            symbols = opened
        return symbols.astype(np.uint32)

    def ends(self) -> np.ndarray:
        """Tokens up to the end of each symbol."""
        symbols = self.symbols.astype(np.int64)
        sizes = np.ones(len(symbols), np.int64)
        rules = symbols >= self.base
        sizes[rules] = self.sizes[symbols[rules] - self.base]
        return np.cumsum(sizes)

    def decode(self, start: int, stop: int, ends: np.ndarray | None = None) -> np.ndarray:
        """Tokens ``start`` to ``stop``, expanding only the symbols that cover them."""
        if stop <= start:
            return np.empty(0, np.uint32)
        ends = self.ends() if ends is None else ends
        first, last = np.searchsorted(ends, [start, stop - 1], side="right")
        before = ends[first - 1] if first else 0
        return self.expand(self.symbols[first : last + 1])[start - before : stop - before]


def write_shards(docs: DataFrame, path: str, tokenizer: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of all texts to a new folder of shards, in ascending doc_id order.

    Each text gets the end id behind it. A null text counts as empty; null doc_ids come first, and repeated ones in
    the order of their texts. An empty table gives no shard.
    """

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer)
        partition = TaskContext.get().partitionId()
        start, held, doc_ids = 0, [], []

        def shard() -> pd.DataFrame:
            grammar = Grammar.of(np.concatenate(held))
            names = ("left", "right", "sizes", "symbols")
            row = {"partition": partition, "start": start, "doc_ids": doc_ids, "lengths": [len(x) for x in held]}
            return pd.DataFrame([row | {"base": grammar.base} | {x: getattr(grammar, x).tobytes() for x in names}])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encode_documents(encoder, batch["text"]), strict=True):
                held.append(ids)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                if sum_tokens(held) >= shard_tokens:
                    yield shard()
                    start, held, doc_ids = start + sum_tokens(held), [], []
        if held:
            yield shard()

    def sum_tokens(held: list[np.ndarray]) -> int:
        return sum(map(len, held))

    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInPandas(shards, SHARD_COLUMNS)
        .write.parquet(path)
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, decoded from the shards.

    ``start`` counts the ids of all documents before it.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                kind = np.uint16 if len(row.left) * 2 == len(row.sizes) else np.uint32
                if not len(row.sizes):
                    kind = np.uint16 if row.base <= 1 << 16 else np.uint32
                arrays = (np.frombuffer(x, kind) for x in (row.left, row.right))
                grammar = Grammar(row.base, *arrays, np.frombuffer(row.sizes, np.uint32), np.frombuffer(row.symbols, kind))
                lengths = np.array(row.lengths, np.int64)
                stops, ends = np.cumsum(lengths), grammar.ends()
                crcs = [crc32_of(grammar.decode(b - n, b, ends)) for n, b in zip(lengths, stops, strict=True)]
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(row.doc_ids, "Int64"),
                        "partition": row.partition,
                        "start": row.start + stops - lengths,
                        "n_tokens": lengths,
                        "ids_crc32": crcs,
                    }
                )

    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    # One row per written partition, so the window is small and its result may be broadcast.
    tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = shards.groupBy("partition").agg(F.sum(tokens).alias("tokens"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("partition", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    found = shards.mapInPandas(
        documents, "doc_id long, partition int, start long, n_tokens long, ids_crc32 long"
    )
    return found.join(F.broadcast(offsets), "partition").select(
        "doc_id", (F.col("offset") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_shard_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids as compressed shards, read them back, and give each document's place and checksum."""
    path = scratch_path(spark, "token-shards")
    write_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, default_tokenizer_path())
    return read_shards(spark, path)
