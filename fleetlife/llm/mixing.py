"""Mixing a corpus to target weights over a tree of domains, languages and sources.

The token budget is handed down the tree by weight. A source can give at most a few epochs of its tokens; what it falls
short of goes to its siblings first, and only what all of them cannot take goes to the language's siblings, and so on
up. Each source then gives whole epochs and a prefix, by tokens, of one more epoch in seeded order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.llm.tokens import worker_encoder, default_tokenizer_path, encode_documents
from fleetlife.session import scratch_path

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 4
#: A node's default weight is its number of tokens to this power, which lifts small languages and sources.
TEMPERATURE = 0.7
SEED = 17
#: Parts of an epoch whose tokens are summed before any single document is looked at.
EPOCH_PARTS = 4096
MAX_LEAVES = 1_000_000

Weights = Callable[[tuple[str, ...], int], float]


def by_temperature(path: tuple[str, ...], tokens: int) -> float:
    """Default weight of a node among its siblings, from its place in the tree and its tokens."""
    return tokens**TEMPERATURE


@dataclass
class Node:
    """A domain, language or source, with the tokens below it and the tokens it gets."""

    path: tuple[str, ...] = ()
    tokens: int = 0
    children: dict[str, "Node"] = field(default_factory=dict)
    budget: float = 0.0


def build_tree(leaves: dict[tuple[str, ...], int]) -> Node:
    root = Node()
    for path, tokens in sorted(leaves.items()):
        node = root
        node.tokens += tokens
        for depth, name in enumerate(path, 1):
            node = node.children.setdefault(name, Node(path[:depth]))
            node.tokens += tokens
    return root


def share_budget(node: Node, budget: float, max_epochs: float, weights: Weights) -> None:
    """Give ``budget`` tokens to a node and below; it never exceeds ``max_epochs`` times the node's tokens.

    Children that cannot take their share are filled up, and the others share what is left by weight.
    """
    node.budget = min(budget, node.tokens * max_epochs)
    open_ = {id(x): x for x in node.children.values() if x.tokens}
    left = node.budget
    while open_:
        total = sum(weights(x.path, x.tokens) for x in open_.values())
        if total <= 0:
            break
        shares = {key: left * weights(x.path, x.tokens) / total for key, x in open_.items()}
        full = [key for key, x in open_.items() if shares[key] >= x.tokens * max_epochs]
        for key in full or list(open_):
            child = open_.pop(key)
            share_budget(child, min(shares[key], child.tokens * max_epochs), max_epochs, weights)
            left -= child.budget


def leaves_of(node: Node) -> Iterator[Node]:
    if not node.children:
        yield node
    for child in node.children.values():
        yield from leaves_of(child)


def token_counts(text: Column, tokenizer: str) -> Column:
    """Number of token ids of a text, its end id included."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = worker_encoder(tokenizer)
        for texts in batches:
            yield pd.Series([len(ids) for ids in encode_documents(encoder, texts)], dtype="int64")

    return count(text.cast("string"))


def with_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``domain``: its own, or the form of a text by its length (note, article or long read)."""
    if "domain" in docs.columns:
        return docs
    size = F.length(F.coalesce("text", F.lit("")))
    return docs.withColumn("domain", F.when(size < 1000, "note").when(size < 10_000, "article").otherwise("long read"))


def leaf_of(levels: Sequence[str]) -> Column:
    """Name of the source that a row belongs to; null level values form a node of their own."""
    return F.concat_ws("\x1f", *(F.coalesce(F.col(x).cast("string"), F.lit("\x1e")) for x in levels))


def place_of(seed: int) -> Column:
    """A row's place in its source's epochs: one of ``EPOCH_PARTS`` parts, and the order inside it."""
    order = F.xxhash64(F.lit(seed), "doc_id")
    return F.struct(F.pmod(order, F.lit(EPOCH_PARTS)).alias("part"), order.alias("order"))


def epoch_limits(
    counted: DataFrame, levels: Sequence[str], budget: int | None, max_epochs: int, weights: Weights, seed: int
) -> DataFrame:
    """(leaf, whole, last) for each source: its whole epochs, and the last place used of one more, null for none.

    ``counted`` is a stored table with doc_id, n_tokens and ``levels``; it is read twice. The result has a row for
    each source and is held by the driver, which refuses more than ``MAX_LEAVES``.
    """
    rows = counted.select(leaf_of(levels).alias("leaf"), place_of(seed).alias("place"), "n_tokens")
    parts = rows.groupBy("leaf", F.col("place.part").alias("part")).agg(F.sum("n_tokens").alias("tokens"))
    totals = parts.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).limit(MAX_LEAVES + 1).collect()
    if len(totals) > MAX_LEAVES:
        raise ValueError(f"the tree has more than {MAX_LEAVES} sources; merge small ones first")
    tree = build_tree({tuple(x["leaf"].split("\x1f")): x["tokens"] for x in totals})
    share_budget(tree, tree.tokens if budget is None else budget, max_epochs, weights)
    given = {"\x1f".join(x.path): divmod(int(x.budget), x.tokens) for x in leaves_of(tree) if x.tokens}
    spark = counted.sparkSession
    rests = spark.createDataFrame([(leaf, rest) for leaf, (_, rest) in given.items()], "leaf string, rest long")

    # Only in the part in which a source's budget ends are single documents looked at.
    before = Window.partitionBy("leaf").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = parts.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0))).join(rests, "leaf")
    ends = ends.where("before < rest and before + tokens >= rest").drop("tokens")
    inside = Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.join(ends, "leaf").where("place.part = part").withColumn("until", F.col("before") + F.sum("n_tokens").over(inside))
    # The document that reaches the budget is the last one used.
    reached = placed.groupBy("leaf").agg(F.min(F.when(F.col("until") >= F.col("rest"), F.col("place"))).alias("last"))
    last = {x["leaf"]: x["last"] for x in reached.collect()}
    limits = [(leaf, whole, last.get(leaf) if rest else None) for leaf, (whole, rest) in given.items()]
    return spark.createDataFrame(limits, "leaf string, whole int, last struct<part:long,order:long>")


def repeat_by_limits(docs: DataFrame, limits: DataFrame, levels: Sequence[str], seed: int) -> DataFrame:
    """(row, epochs) for the rows of ``docs`` that are used; texts stay where they are, as ``limits`` is small."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), leaf_of(levels).alias("leaf"), place_of(seed).alias("place"))
    extra = F.coalesce(F.col("place") <= F.col("last"), F.lit(False)).cast("int")
    return rows.join(limits, "leaf").select("row", (F.col("whole") + extra).alias("epochs")).where("epochs > 0")


def choose_epochs(
    docs: DataFrame,
    levels: Sequence[str] = LEVELS,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    weights: Weights = by_temperature,
    seed: int = SEED,
) -> DataFrame:
    """Add ``epochs``, how often a row is used; rows used 0 times are left out.

    ``docs`` is a stored table with doc_id, n_tokens and the columns ``levels``, from the root down. ``budget`` is the
    number of tokens wanted, by default as many as the table has. A source's last epoch ends with the document that
    reaches its budget, so it exceeds the budget by less than one document. Rows of one doc_id are chosen together.
    An existing column ``epochs`` is replaced.
    """
    chosen = repeat_by_limits(docs, epoch_limits(docs, levels, budget, max_epochs, weights, seed), levels, seed)
    return chosen.select(*(F.col("row")[x].alias(x) for x in docs.columns if x != "epochs"), "epochs")


def mix_documents(
    docs: DataFrame, tokenizer: str, budget: int | None = None, max_epochs: int = MAX_EPOCHS, weights: Weights = by_temperature, seed: int = SEED
) -> DataFrame:
    """``docs`` mixed to the weights: each document once for every epoch that uses it.

    ``docs`` is a stored table with doc_id, text, lang and source, and a domain if it has one.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "mixing")
    counted = with_domain(docs).select("doc_id", *LEVELS, token_counts(F.col("text"), tokenizer).alias("n_tokens"))
    counted.write.parquet(path)
    limits = epoch_limits(spark.read.schema(counted.schema).parquet(path), LEVELS, budget, max_epochs, weights, seed)
    chosen = repeat_by_limits(with_domain(docs), limits, LEVELS, seed)
    return chosen.select("row", F.explode(F.sequence(F.lit(1), "epochs"))).select(*(F.col("row")[x].alias(x) for x in docs.columns))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents a mix of the whole corpus uses, and in how many epochs."""
    docs = with_domain(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    path = scratch_path(spark, "mixing")
    tokens = token_counts(F.col("text"), default_tokenizer_path()).alias("n_tokens")
    docs.select("doc_id", *LEVELS, tokens).write.parquet(path)
    return choose_epochs(spark.read.parquet(path))
