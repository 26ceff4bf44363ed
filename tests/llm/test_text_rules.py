"""Quality, privacy, mixing, toxicity and language on small made-up rows."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlife.llm import language, mixing, privacy, quality, tokens, toxicity


def test_binomial_tail(spark):
    cases = [(0, 100, 0.02), (3, 400, 0.02), (150, 20000, 0.01)]
    for k, n, p in cases:
        got = spark.range(1).select(quality.binomial_at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        terms = (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1))
        assert got == pytest.approx(sum(map(math.exp, terms)), rel=1e-9)


def test_quality_counts_and_cutoffs(spark):
    good = [(i, " ".join(f"w{i}x{k}" for k in range(40))) for i in range(3000)]
    bad = [(5000 + i, " ".join(f"w{i}y{k}%%%" for k in range(40))) for i in range(300)]
    odd = [(9000, None), (9001, ""), (9002, "a b c d e f a b c d e g\nline\nline\n \n "), (None, good[0][1])]
    docs = spark.createDataFrame([(*x, 1) for x in good + bad + odd], "doc_id long, text string, band int")
    labels = spark.createDataFrame([(i, 1) for i, _ in good] + [(i, 0) for i, _ in bad[:150]], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.judge_documents(docs, labels).collect()}
    assert all(got[i]["kept"] for i, _ in good) and got[None]["kept"]
    assert not any(got[i]["kept"] for i, _ in bad)
    counts = got[9002]["measures"]
    assert [counts[x] for x in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")] == [14, 20, 1, 10]
    assert not got[9000]["kept"] and got[9000]["measures"]["n_words"] == 0
    # Without labels only the base rules reject.
    assert quality.judge_documents(docs, labels.where("false")).where("kept").count() == 3301


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The patterns as they are written down, without the shortcuts for long texts."""
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(x) <= 255 for x in match[0].split(".")),
                "card": 12 <= len(digits) <= 19 and privacy.passes_luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((*match.span(), kind))
    return sorted(found, key=lambda x: (x[0], privacy.KINDS.index(x[2])))


def test_personal_spans_equal_the_plain_patterns():
    # Made-up fragments; the card number is the usual test number.
    parts = ["1", "23", "456", ".", "-", " ", "+", "(", ")", "@", "a", "b.", "_", "4111111111111111", "x@y.z", "é"]
    rng = random.Random(2)
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 24)))
        assert privacy.personal_spans(text) == plain_spans(text)
    assert privacy.personal_spans(None) == []


def test_revealing_names_are_masked(spark):
    # Made-up people: one name always stands by one address, common words stand by many.
    names = ["alpha", "bravo", "charlie", "delta", "echo", "foxtrot"]
    rows = [(i, f"Zorbaq {x} wrote from zq@example.com", "s") for i, x in enumerate(names)]
    letters = "abcdefghijklmnopqrst"
    rows += [(100 + i, f"somebody {x}{x}{x} wrote from {x}@example.com", "s") for i, x in enumerate(letters)]
    rows += [(200, None, "s"), (201, "Zorbaq is not given away here", "s"), (None, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = privacy.sanitise(docs)
    assert got.columns == docs.columns and got.count() == len(rows)
    texts = {r["doc_id"]: r["text"] for r in got.collect()}
    assert texts[0] == "[TERM] alpha wrote from [EMAIL]"
    assert texts[100] == "somebody aaa wrote from [EMAIL]"
    assert texts[200] is None and texts[201] == "Zorbaq is not given away here"


def test_shortages_go_to_siblings_first():
    leaves = {("web", "en", "a"): 100, ("web", "en", "b"): 1000, ("web", "de", "c"): 1000, ("books", "en", "d"): 1000}
    tree = mixing.build_tree(leaves)
    mixing.share_budget(tree, 1600, 1, lambda path, tokens: 1.0)
    # "a" can give 100 of its 200; its sibling "b" takes the rest, and no other branch changes.
    assert {x.path[2]: round(x.budget) for x in mixing.leaves_of(tree)} == {"a": 100, "b": 300, "c": 400, "d": 800}


def test_surroundings_are_whole_words():
    long = "x" * 5000
    text = f"alpha {long} beta a@b.cd gamma {long} delta end"
    at = text.index("a@b.cd")
    assert privacy.whole_words(text, at, -1, 2) == [long, "beta"]
    assert privacy.whole_words(text, at, -1, 9) == ["alpha", long, "beta"]
    assert privacy.whole_words(text, at + 6, 1, 2) == ["gamma", long]
    assert privacy.whole_words(text, len(text), 1, 3) == []


def test_mix_meets_budgets_within_a_document(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["en", "de", None]), rng.choice("xyz"), rng.randint(1, 50), "own") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_tokens long, _leaf string")
    same = lambda path, tokens: 1.0
    got = mixing.choose_epochs(docs.drop("_leaf"), ("lang", "source"), weights=same, max_epochs=4).toPandas()
    total = docs.agg(F.sum("n_tokens")).first()[0]
    sums = (got["n_tokens"] * got["epochs"]).groupby([got["lang"].fillna("-"), got["source"]]).sum()
    assert len(sums) == 9 and ((sums >= total // 9 - 1) & (sums < total / 9 + 50)).all()
    assert mixing.choose_epochs(docs.where("false"), ("lang", "source")).count() == 0


def test_mix_follows_the_domains_of_the_table(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, " ".join(["word"] * rng.randint(1, 40)), rng.choice(["web", "code", "code", "code"]), "en", "s", "own") for i in range(600)]
    rows += [(600, None, "web", None, "s", "own"), (None, "no id", "web", "en", "s", "own"), (3, rows[3][1], "code", "en", "s", "own")]
    spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string, leaf string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    # All tokens come from one domain by weight, and as often as four epochs allow.
    only_web = lambda path, tokens: 1.0 if path[0] == "web" else 0.0
    tokenizer = tokens.default_tokenizer_path()
    mixed = mixing.mix_documents(docs, tokenizer, budget=10**9, weights=only_web)
    assert mixed.columns == docs.columns
    got = mixed.toPandas()
    assert set(got["domain"]) == {"web"}
    counts = got.groupby(got["doc_id"].fillna(-1)).size()
    assert set(counts) == {4} and len(counts) == docs.where("domain = 'web'").count()
    # Without a domain column, texts are told apart by length.
    assert mixing.mix_documents(docs.drop("domain"), tokenizer).count() > 0


def test_toxicity_finds_insults_with_gaps():
    # Made-up sentences of random syllables; the marked words are mild insults.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha"], k=rng.randint(1, 3)))
    clean = lambda: ". ".join(" ".join(word() for _ in range(12)) for _ in range(5))
    toxic = lambda: clean() + " " + " ".join(rng.choices(["idiot", "scumbag", "clownish"], k=2)) + " " + word()
    texts = [toxic() for _ in range(60)] + [clean() for _ in range(120)]
    model = toxicity.train(texts, np.array([True] * 60 + [False] * 120))
    held = [toxic() for _ in range(40)], [clean() for _ in range(80)]
    assert (model.scores(held[0]) >= 0.7).mean() > 0.9 and (model.scores(held[1]) >= 0.7).mean() < 0.1
    plain, changed, other = model.word_margins(["scumbag", "scuxmbag", "thereon"])
    assert plain > changed > other
    assert model.scores([None, "", " "]).tolist() == [0, 0, 0]


def test_languages_on_held_out_rows(spark):
    # Made-up texts of common words in four languages.
    words = {"en": "the and of with that from this have", "de": "der und die nicht mit auf eine sich", "fr": "les des une dans que pour sur avec", "es": "los las una por con para como del"}
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(words[x].split(), k=12)), x) for i, x in enumerate(rng.choices(list(words), k=400))]
    rows += [(900, None, "en"), (901, "123 !", None), (None, "the and of with", "en")]
    docs = spark.createDataFrame([(*x, 0.5) for x in rows], "doc_id long, text string, lang string, score double")
    got = {r["doc_id"]: r for r in language.detect_languages(docs, toxicity.remainder(F.col("doc_id"), 4) == 2).collect()}
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
    assert np.mean([got[i]["lang_pred"] == x for i, _, x in rows[:400] if got[i]["held_out"]]) > 0.98
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und" and got[None]["lang_pred"] == "en"
