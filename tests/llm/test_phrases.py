"""Phrases counted shard by shard against plain counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetlife.llm import phrases


def plain_phrases(rows, least, top):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        found = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 5):
                found.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        likely = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        scored = []
        for phrase, a in likely.items():
            inside = lambda q: any(q[i : i + len(phrase)] == phrase for i in range(len(q) - len(phrase) + 1))
            if any(len(q) > len(phrase) and 100 * b >= 80 * a and inside(q) for q, b in likely.items()):
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


@pytest.fixture
def rows():
    rng = random.Random(5)
    words = ["Alpha", "beta", "É", "gamma\x85x", "of", "the", "new", "york", "x\x1cy", "rare"]
    fixed = ["new york city hall", "of the", "united states of america", "a a a a a"]

    def text():
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(60))]
        return "".join(x + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". "]) for x in parts)

    made = [(rng.choice(["en", "en", "en", "fr", None, "und", ""]), text()) for _ in range(400)]
    return made + made[:20] + [("en", None), ("en", ""), ("de", "."), ("en", "new york " * 3000)]


@pytest.mark.parametrize("shards", [1, 3])
def test_phrases_equal_plain_counts(spark, rows, shards):
    docs = spark.createDataFrame([(*x, 1) for x in rows], "lang string, text string, n int").repartition(5)
    got = phrases.mine_phrases(docs, least=10, top=40, shards=shards).collect()
    assert sorted(map(tuple, got)) == plain_phrases(rows, 10, 40)


def test_small_table_of_frequent_phrases_changes_no_count(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, "lang string, text string")
    phrases.write_blocks(docs, f"{tmp_path}/blocks", 2, block_words=500)
    blocks = spark.read.schema(phrases.BLOCK_COLUMNS).parquet(f"{tmp_path}/blocks")
    wide, narrow = (phrases.phrase_counts(blocks, 10, 2, table_bits=bits) for bits in (20, 3))
    assert sorted(map(tuple, wide.collect())) == sorted(map(tuple, narrow.collect()))


def test_words_that_become_frequent_late_lose_no_count(spark):
    """In a small table a phrase shares its entry with others that were frequent before its own words were."""
    rng = random.Random(7)
    blocks, expected = [], Counter()
    for lang in "abcdefghijklmnop":
        for shard in range(3):
            weights = [rng.choice([0.02, 0.02, 1]) for _ in "stuvwxyz"]
            codes = []
            for _ in range(60):
                piece = rng.choices(range(1, 9), weights, k=6)
                words = ["_stuvwxyz"[x] for x in piece]
                expected.update((lang, " ".join(words[i : i + k]), k) for k in range(1, 5) for i in range(7 - k))
                codes += [*piece, 0]
            blocks.append((lang, 360, bytearray(np.array(codes, np.int32).tobytes()), ".".join("stuvwxyz"), shard))
    counts = phrases.phrase_counts(spark.createDataFrame(blocks, phrases.BLOCK_COLUMNS), 12, 3, table_bits=9).collect()
    assert sorted(map(tuple, counts)) == sorted((*x, n) for x, n in expected.items() if n >= 12)


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
