"""Language of a text in two steps: the family first, then the language within it.

Closely related languages share most of their letter sequences, so one machine for all languages spends its effort on
telling families apart. Here linear support vector machines first choose the family, and machines for every two
languages of it then vote on the language.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm.svm import fit_linear, squash
from fleetlife.llm.toxicity import remainder

#: Language families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
BUCKETS = 4096
#: Labelled documents learnt from, shared evenly by all languages.
SAMPLE = 2000
UNKNOWN = "und"

_ASCII = np.arange(128, dtype=np.uint32)
_ASCII[[i for i in range(128) if not chr(i).isalpha()]] = 32


def letter_profile(text: str) -> np.ndarray:
    """Hashed counts of the whole text's sequences of two and three letters, damped and of length 1."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 128, _ASCII[np.minimum(codes, 127)], codes)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    two = codes[:-1] * np.uint32(40503) + codes[1:] * np.uint32(2654435761)
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0x2C1B3C6D) + codes[2:]
    counts = sum(
        np.bincount((x * np.uint32(0x297A2D39)) >> np.uint32(20), minlength=BUCKETS) for x in (two, three)
    )
    profile = np.sqrt(counts.astype(np.float32))
    return profile / max(float(np.linalg.norm(profile)), 1e-9)


@dataclass
class LanguageModel:
    """``families`` has each family's machine; ``pairs`` those of every two languages within one family."""

    languages: dict[str, list[str]] = field(default_factory=dict)
    families: dict[str, tuple[np.ndarray, float]] = field(default_factory=dict)
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    @classmethod
    def train(cls, profiles: np.ndarray, languages: np.ndarray) -> LanguageModel:
        family_of = {x: name for name, codes in FAMILIES.items() for x in codes}
        model = cls()
        for language in sorted(set(languages)):
            model.languages.setdefault(family_of.get(language, language), []).append(language)
        of = np.array([family_of.get(x, x) for x in languages])
        if len(model.languages) > 1:
            model.families = {name: fit_linear(profiles, of == name) for name in model.languages}
        for codes in model.languages.values():
            for a, b in combinations(codes, 2):
                rows = (languages == a) | (languages == b)
                model.pairs[a, b] = fit_linear(profiles[rows], languages[rows] == a)
        return model

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1; ``und`` and 0 for a text without letters or a model without languages.

        Most votes win, then the larger sum of margins, then the first in the alphabet.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        profile = letter_profile(text)
        margins = {name: float(profile @ w + b) for name, (w, b) in self.families.items()}
        family = max(margins, key=margins.get) if margins else next(iter(self.languages))
        score = float(squash(np.float64(margins.get(family, 4.0)), 4.0))
        codes = self.languages[family]
        votes = {code: [0, 0.0] for code in codes}
        for a, b in combinations(codes, 2):
            weights, bias = self.pairs[a, b]
            margin = float(profile @ weights + bias)
            votes[a if margin > 0 else b][0] += 1
            votes[a][1] += margin
            votes[b][1] -= margin
        best = max(codes, key=lambda code: votes[code])
        if len(codes) > 1:
            score *= float(squash(np.float64(votes[best][1] / (len(codes) - 1)), 4.0))
        return best, score


def detect_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs`` (doc_id, text, lang).

    Learns from rows with a language that are not held out: of each language the first in the order of a hash of their
    doc_id, ``SAMPLE`` documents in all. Rows with a null doc_id are predicted, but not learnt from.
    """
    known = docs.where(~held_out & F.col("lang").isNotNull()).select("doc_id", F.col("lang").cast("string"))
    languages = sorted(x["lang"] for x in known.select("lang").distinct().collect())
    each = max(1, SAMPLE // max(len(languages), 1))
    chosen = [
        x["doc_id"]
        for language in languages
        for x in known.where(F.col("lang") == language).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each).collect()
    ]

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [letter_profile(x).tobytes() for x in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "profile": found})

    learnt = docs.where(F.col("doc_id").isin(chosen) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = learnt.select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string")).orderBy("doc_id", "text")
    sample = rows.mapInPandas(profiles, "lang string, profile binary").toPandas()
    model = LanguageModel()
    if len(sample):
        vectors = np.frombuffer(b"".join(sample["profile"]), np.float32).reshape(len(sample), BUCKETS)
        model = LanguageModel.train(vectors, sample["lang"].to_numpy(str))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([model.predict(x) for x in batch["text"]], batch.index, ["lang_pred", "score"])
            yield batch.drop(columns="text").join(found)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    return rows.mapInPandas(predict, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out for testing."""
    return detect_languages(spark.read.parquet(f"{sf_dir}/documents.parquet"), remainder(F.col("doc_id"), 4) == 2)
