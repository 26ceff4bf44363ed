"""Document quality by a generalised additive model with pairwise interactions.

A text is described by a few measures, such as its share of capitals. Each measure is cut into bins and gets a table
with one number for each bin; the pairs of measures that matter most together get a table for each pair of bins. The
score is the sum of the numbers looked up, so every verdict can be read off the tables.

The tables are learnt by boosting: measure after measure, in many rounds, a tree of at most four leaves is fitted to
what the model still gets wrong, and a tenth of it is added to the measure's table. Pairs follow once the measures
alone have been learnt.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm.svm import squash
from fleetlife.llm.toxicity import remainder
from fleetlife.session import scratch_path

MEASURES = (
    "log_words", "word_length", "capitals", "digits", "symbols", "exclamations", "stops", "line_breaks",
    "distinct_words", "repeated_neighbours", "repeated_lines", "short_words",
)

#: Labelled documents that the model learns from, at most.
SAMPLE = 50_000
BINS = 32
ROUNDS = 200
RATE = 0.1
#: Pairs of measures that get a table.
PAIRS = 8
#: Leaves hold at least this much weight, and their values are drawn towards 0 as if they held this much more.
LEAST_WEIGHT = 1.0
#: Score from which a document is called good.
THRESHOLD = 0.7


def _of_bytes(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_CLASSES = np.column_stack(
    [_of_bytes(x) for x in (bytes(range(65, 91)), b"0123456789", b"#*$%&|<>{}[]=_~^\\", b"!?", b".,;:", b"\n")]
).astype(float)


def measure(text: str | None) -> list[float]:
    """The ``MEASURES`` of a whole text; a null text counts as empty, and all measures of a blank one are 0."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(MEASURES)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    shares = np.bincount(data, minlength=256) @ _CLASSES / len(data)
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n = len(words)
    return [
        np.log(n),
        lengths.mean(),
        *shares,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        (lengths <= 3).mean(),
    ]


def gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """How much a leaf with these sums improves the fit; minus infinity for one with too little weight."""
    return np.where(weight >= LEAST_WEIGHT, slope**2 / (weight + LEAST_WEIGHT), -np.inf)


def leaf(slope: np.ndarray, weight: np.ndarray) -> float:
    return slope.sum() / (weight.sum() + LEAST_WEIGHT)


def best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins, or the whole row's gain and 0 if no cut is better."""
    s, w = slope.cumsum(), weight.cumsum()
    whole = float(s[-1] ** 2 / (w[-1] + LEAST_WEIGHT))
    if len(s) < 2:
        return whole, 0
    both = gain(s[:-1], w[:-1]) + gain(s[-1] - s[:-1], w[-1] - w[:-1])
    at = int(both.argmax())
    return (float(both[at]), at + 1) if both[at] > whole else (whole, 0)


def tree_of_bins(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """The value of each bin in a tree of at most 2 to the power ``depth`` leaves."""
    cut = best_cut(slope, weight)[1] if depth else 0
    if not cut:
        return np.full(len(slope), leaf(slope, weight))
    return np.concatenate([tree_of_bins(slope[x], weight[x], depth - 1) for x in (slice(cut), slice(cut, None))])


def tree_of_pairs(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts a table by rows and then each part by columns, or the other way."""
    found = (-np.inf, np.zeros_like(slope))
    for flip in (False, True):
        s, w = (x.T if flip else x for x in (slope, weight))
        above = s.cumsum(0)[:-1], w.cumsum(0)[:-1]
        below = s.sum(0) - above[0], w.sum(0) - above[1]
        # The best cut by columns above and below each cut by rows.
        total = np.zeros(len(s) - 1)
        for side_s, side_w in (above, below):
            left_s, left_w = side_s.cumsum(1), side_w.cumsum(1)
            cuts = gain(left_s, left_w) + gain(left_s[:, -1:] - left_s, left_w[:, -1:] - left_w)
            total += np.maximum(cuts.max(1), gain(left_s[:, -1], left_w[:, -1]))
        if len(total) and total.max() > found[0]:
            row = int(total.argmax()) + 1
            parts = [tree_of_bins(s[x].sum(0), w[x].sum(0), 1) for x in (slice(row), slice(row, None))]
            values = np.repeat(parts, [row, len(s) - row], axis=0)
            found = (float(total.max()), values.T if flip else values)
    return found


@dataclass
class AdditiveModel:
    """``edges`` cut each measure into bins; ``single`` has a table for each measure, ``paired`` one for each pair."""

    edges: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    paired: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        """Bin of each measure, by column."""
        return np.column_stack([np.searchsorted(edges, x, side="right") for edges, x in zip(self.edges, rows.T, strict=True)])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        if self.edges and len(rows):
            bins = self.bins(rows)
            for table, x in zip(self.single, bins.T, strict=True):
                total += table[x]
            for (i, j), table in self.paired.items():
                total += table[bins[:, i], bins[:, j]]
        return squash(total)


def bin_edges(values: np.ndarray) -> np.ndarray:
    """Lower edges of all bins but the first; a value that many rows share gets a bin of its own."""
    edges, times = np.unique(np.quantile(values, np.linspace(0, 1, BINS + 1)), return_counts=True)
    return np.union1d(edges[1:], np.nextafter(edges[times > 1], np.inf))


def train(rows: np.ndarray, good: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> AdditiveModel:
    """Fit the tables to labelled rows. Without both labels, every score is the share of good rows, or 0.5 without any."""
    share = (good.sum() + 0.5) / (len(good) + 1)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if good.all() or not good.any():
        return model
    model.edges = [bin_edges(x) for x in rows.T]
    sizes = [len(x) + 1 for x in model.edges]
    model.single = [np.zeros(n) for n in sizes]
    bins = model.bins(rows)
    total = np.full(len(rows), model.base)

    def sums(cells: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        likely = squash(total)
        return np.bincount(cells, good - likely, n), np.bincount(cells, likely * (1 - likely), n)

    for _ in range(rounds):
        for i, table in enumerate(model.single):
            step = RATE * tree_of_bins(*sums(bins[:, i], sizes[i]))
            table += step
            total += step[bins[:, i]]

    cells = {(i, j): bins[:, i] * sizes[j] + bins[:, j] for i, j in combinations(range(len(sizes)), 2)}

    def tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        shape = sizes[pair[0]], sizes[pair[1]]
        return tree_of_pairs(*(x.reshape(shape) for x in sums(cells[pair], shape[0] * shape[1])))

    chosen = sorted(cells, key=lambda pair: -tree(pair)[0])[:pairs]
    model.paired = {pair: np.zeros((sizes[pair[0]], sizes[pair[1]])) for pair in chosen}
    for _ in range(rounds // 2):
        for pair, table in model.paired.items():
            step = RATE * tree(pair)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``, learnt from labelled rows not held out.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad, others left out). Each text is measured
    once. The model learns from the first ``SAMPLE`` labelled rows in the order of a hash of their doc_id. Of labels
    that disagree, the smallest counts. Rows with a null doc_id are scored, but not learnt from.
    """
    spark = docs.sparkSession

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(measures=[measure(text) for text in batch["text"]])

    schema = "doc_id long, held_out boolean, measures array<double>"
    path = scratch_path(spark, "quality-measures")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    rows.mapInPandas(measured, schema).write.parquet(path)
    rows = spark.read.schema(schema).parquet(path)

    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    learnt = rows.where("not held_out").join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "measures").limit(SAMPLE)
    sample = learnt.select("measures", "quality").toPandas()
    model = train(np.array(sample["measures"].tolist()).reshape(-1, len(MEASURES)), sample["quality"].to_numpy(int) == 1)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = model.scores(np.array(batch["measures"].tolist()).reshape(-1, len(MEASURES)))
            yield batch.drop(columns="measures").assign(score=score, predicted=(score >= THRESHOLD).astype("int32"))

    return rows.mapInPandas(scored, "doc_id long, held_out boolean, score double, predicted int")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labelled ones is held out for testing."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{x}.parquet") for x in ("documents", "labels"))
    return score_documents(docs, labels, remainder(F.col("doc_id"), 4) == 2)
