"""Toxic documents by a subsequence string kernel, a support vector machine and Nyström landmarks.

Two words are alike if they share subsequences of letters; letters may lie apart, at a discount for each one between.
An insult with gaps or inserted characters therefore stays close to the insult. A sentence is the sum of its words.

The kernel is approximated by a set of landmark words, and the machine is trained on sentences in that space. Since the
kernel is a sum over subsequences, the trained machine can be folded into one weight for each subsequence, so scoring a
word costs one table look-up for each of its subsequences, whatever the number of landmarks.

Labels are known for documents only. All sentences of a clean document count as clean. A toxic document has at least one
toxic sentence: training starts from its sentences with the most suspicious words and moves to those that the machine
itself finds worst.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm.svm import fit_linear, squash
from fleetlife.llm.tokens import ragged

LETTERS = 4
#: A subsequence of four letters may stretch over this many characters.
SPAN = 7
DECAY = 0.6
TABLE_BITS = 20

#: Bounds of the labelled sample that the machine is trained on.
TOXIC_SAMPLE = 700
CLEAN_SAMPLE = 700
TOXIC_LANDMARKS = 100
COMMON_LANDMARKS = 40
#: Cost of a sentence on the wrong side; chosen on training rows.
PENALTY = 3000.0
#: Score from which a document is called toxic.
THRESHOLD = 0.7

_SENTENCE_END = re.compile(r"[.!?\n]+(?=\s|$)")
#: Places of the other letters after the first, and the discount for the characters between.
PATTERNS = [(places, DECAY ** (places[-1] - LETTERS + 1)) for places in combinations(range(1, SPAN), LETTERS - 1)]


def words_of(sentence: str) -> list[str]:
    """Lower-case words; letters that stand alone one after the other ("a b c") form one word."""
    words: list[str] = []
    alone = False
    for word in sentence.lower().split():
        single = len(word) == 1
        if single and alone:
            words[-1] += word
        else:
            words.append(word)
        alone = single
    return words


def subsequences(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, subsequence code, discount) for all subsequences of all words."""
    padded = "".join(f"^{word}$" + "\0" * SPAN for word in words)
    codes = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(words)), [len(word) + 2 + SPAN for word in words])
    mixed = codes * np.uint32(2654435761)
    at = np.flatnonzero(codes[: len(codes) - SPAN + 1])
    found = []
    for places, discount in PATTERNS:
        inside = at[codes[at + places[-1]] != 0]
        code = mixed[inside]
        for place in places:
            code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + mixed[inside + place]
        found.append((owner[inside], code >> np.uint32(32 - TABLE_BITS), np.full(len(inside), discount, np.float32)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def lengths_of(owner: np.ndarray, code: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Length of each word's vector of subsequences; a repeated subsequence is taken as separate ones."""
    return np.sqrt(np.maximum(np.bincount(owner, value.astype(float) ** 2, n), 1e-9))


def table_scores(words: Sequence[str], table: np.ndarray) -> np.ndarray:
    """Each word's dot product with ``table``, which has a row of weights for each subsequence code."""
    out = np.zeros((len(words), table.shape[1]))
    for i in range(0, len(words), 20_000):
        part = words[i : i + 20_000]
        owner, code, value = subsequences(part)
        sizes = lengths_of(owner, code, value, len(part))
        for k in range(table.shape[1]):
            out[i : i + len(part), k] = np.bincount(owner, table[code, k] * value, len(part)) / sizes
    return out


@dataclass
class ToxicityModel:
    """``table`` has the weight of each subsequence; ``slope`` and ``middle`` turn a margin into a score."""

    table: np.ndarray
    bias: float
    slope: float
    middle: float

    def word_margins(self, words: Sequence[str]) -> np.ndarray:
        return table_scores(words, self.table)[:, 0]

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Score of each text; 0 for one without a word."""
        numbers: dict[str, int] = {}
        used, ends, owners = [], [], []
        for i, text in enumerate(texts):
            for sentence in _SENTENCE_END.split(text or ""):
                if words := words_of(sentence):
                    used += [numbers.setdefault(word, len(numbers)) for word in words]
                    ends.append(len(used))
                    owners.append(i)
        if not used:
            return np.zeros(len(texts))
        margins = np.add.reduceat(self.word_margins(list(numbers))[used], np.append(0, ends[:-1])) + self.bias
        margin, sentences = evidence(margins, np.array(owners), len(texts))
        return np.where(sentences > 0, squash(margin, self.slope, self.middle), 0.0)


def evidence(margins: np.ndarray, owners: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's evidence from the margins of its sentences, and its number of sentences.

    Toxic sentences add up, but a long text has more chances of one by accident, which the root of its length offsets.
    """
    sentences = np.bincount(owners, minlength=n)
    return np.bincount(owners, np.maximum(margins, 0), n) / np.sqrt(np.maximum(sentences, 1)), sentences


def choose_landmarks(toxic: list[set[str]], clean: list[set[str]]) -> tuple[list[str], dict[str, float]]:
    """Words that mark toxic documents most, then the most common ones; and the suspicion of the former."""
    bad, good = Counter(w for words in toxic for w in words), Counter(w for words in clean for w in words)
    rest = (len(toxic) + 1) / (len(clean) + 1)
    suspicion = {}
    for word, n in bad.items():
        usual = (good[word] + 0.5) * rest
        if n >= 3 and n > 3 * usual and len(word) >= 3:
            suspicion[word] = (n - usual) / np.sqrt(usual + 1)
    worst = sorted(suspicion, key=lambda w: (-suspicion[w], w))[:TOXIC_LANDMARKS]
    common = [w for w, _ in sorted((good + bad).items(), key=lambda x: (-x[1], x[0])) if w not in suspicion]
    return worst + common[:COMMON_LANDMARKS], {w: suspicion[w] for w in worst}


def landmark_vectors(words: Sequence[str], codes: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Each word in the space that the landmarks span; ``basis`` has a row for each subsequence code of ``codes``."""
    place = np.full(1 << TABLE_BITS, -1)
    place[codes] = np.arange(len(codes))
    out = np.zeros((len(words), basis.shape[1]), np.float32)
    for i in range(0, len(words), 500):
        part = words[i : i + 500]
        owner, code, value = subsequences(part)
        sizes = lengths_of(owner, code, value, len(part))
        known = place[code] >= 0
        owner, row, value = owner[known], place[code[known]], value[known] / sizes[owner[known]]
        order = np.argsort(owner, kind="stable")
        starts = np.flatnonzero(np.diff(owner[order], prepend=-1))
        if len(starts):
            sums = np.add.reduceat(basis[row[order]] * value[order, None], starts)
            out[i + owner[order][starts]] = sums
    return out


def sentence_vectors(rows: np.ndarray, flat: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """The sum of each sentence's word vectors; ``flat`` lists the words' rows, and ``heads`` where sentences begin."""
    out = np.zeros((len(heads), rows.shape[1]), np.float32)
    ends = np.append(heads[1:], len(flat))
    for i in range(0, len(heads), 2000):
        part = heads[i : i + 2000]
        out[i : i + 2000] = np.add.reduceat(rows[flat[part[0] : ends[i : i + 2000][-1]]], part - part[0])
    return out


def train(texts: Sequence[str], toxic: np.ndarray, rounds: int = 3) -> ToxicityModel | None:
    """Train on labelled documents; None if either class is missing or nothing tells them apart."""
    sentences, owners = [], []
    for i, text in enumerate(texts):
        for sentence in _SENTENCE_END.split(text or ""):
            if words := words_of(sentence):
                sentences.append(words)
                owners.append(i)
    owners = np.array(owners, int)
    held: list[set[str]] = [set() for _ in texts]
    for i, words in zip(owners, sentences, strict=True):
        held[i].update(x.strip(".,;:!?") for x in words)
    landmarks, suspicion = choose_landmarks([held[i] for i in np.flatnonzero(toxic)], [held[i] for i in np.flatnonzero(~toxic)])
    if not suspicion or toxic.all():
        return None

    # One column of subsequence weights for each landmark; their products are the kernel.
    owner, code, value = subsequences(landmarks)
    used, column = np.unique(code, return_inverse=True)
    marks = np.zeros((len(used), len(landmarks)), np.float32)
    np.add.at(marks, (column, owner), value / lengths_of(owner, code, value, len(landmarks))[owner])
    power, axes = np.linalg.eigh(marks.T.astype(float) @ marks)
    keep = power > 1e-4 * power[-1]
    project = (axes[:, keep] / np.sqrt(power[keep])).astype(np.float32)
    numbers: dict[str, int] = {}
    flat = np.array([numbers.setdefault(w, len(numbers)) for words in sentences for w in words])
    heads = np.cumsum([0, *map(len, sentences)])[:-1]
    words = list(numbers)
    rows = landmark_vectors(words, used, marks @ project)
    vectors = sentence_vectors(rows, flat, heads)

    margins = np.maximum.reduceat(np.array([suspicion.get(word.strip(".,;:!?"), 0.0) for word in words])[flat], heads)
    suspect = toxic[owners] & (margins > 0)
    for _ in range(rounds):
        # A toxic document is represented by its worst sentences, a clean one by all of them.
        top = np.full(len(texts), -np.inf)
        np.maximum.at(top, owners, margins)
        witness = suspect & (margins > 0) & (margins >= top[owners] / 2)
        if not witness.any():
            break
        fit = witness | ~toxic[owners]
        weights, bias = fit_linear(vectors[fit], witness[fit], PENALTY)
        margins = vectors @ weights + bias
    top, _ = evidence(margins, owners, len(texts))
    slope, middle = calibrate(top, toxic)
    table = np.zeros((1 << TABLE_BITS, 1), np.float32)
    table[used, 0] = marks @ project @ weights
    return ToxicityModel(table, bias, slope, middle)


def calibrate(margin: np.ndarray, positive: np.ndarray, caution: float = 3.0) -> tuple[float, float]:
    """Slope and middle of a score whose threshold suits the training documents best.

    The share of clean documents above it counts ``caution`` times as much as the share of toxic ones below.
    """
    order = np.argsort(margin, kind="stable")
    values = margin[order]
    cost = np.cumsum(positive[order]) / positive.sum() + caution * (1 - np.cumsum(~positive[order]) / (~positive).sum())
    # A cut can only lie between different values.
    cost[:-1][values[1:] == values[:-1]] = np.inf
    i = int(cost[:-1].argmin())
    cut = (values[i] + values[i + 1]) / 2
    slope = 4 / max(float(np.std(margin)), 1e-6)
    return slope, cut - np.log(THRESHOLD / (1 - THRESHOLD)) / slope


def remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the doc_id as text, modulo ``parts``; rows whose remainder is set aside are never learnt from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(parts))


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``, trained on labelled rows not held out.

    The training sample is the first documents of each label in the order of a hash of their doc_id, at most
    ``TOXIC_SAMPLE`` and ``CLEAN_SAMPLE``. Null and blank texts score 0, and so does everything if the labels do not
    show both kinds. Of repeated labels, the smallest counts. Rows with a null doc_id are scored, but never trained on.
    """
    labels = labels.groupBy("doc_id").agg(F.min("toxic").alias("toxic"))
    known = docs.select("doc_id", "text").where(~held_out).join(labels.select("doc_id", "toxic"), "doc_id")
    order = F.xxhash64("doc_id")
    # The ids are chosen before their texts are fetched.
    ids = labels.where(~held_out & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    bounds = ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))
    chosen = [x["doc_id"] for label, n in bounds for x in ids.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(n).collect()]
    sample = known.where(F.col("doc_id").isin(chosen) & F.col("toxic").isin(0, 1)).dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas()
    model = train(sample["text"].fillna("").tolist(), sample["toxic"].to_numpy(int) == 1) if len(sample) else None

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i : i + 500]
                found = model.scores(part["text"]) if model else np.zeros(len(part))
                yield part.drop(columns="text").assign(score=found, predicted=(found >= THRESHOLD).astype("int32"))

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    return rows.mapInPandas(score, "doc_id long, held_out boolean, score double, predicted int")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled ones is held out for testing."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{x}.parquet") for x in ("documents", "labels"))
    return score_toxicity(docs, labels, remainder(F.col("doc_id"), 3) == 1)
