"""The additive quality model: tables, interactions and held-out accuracy on made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlife.llm import additive


def test_learns_an_interaction_that_no_single_measure_shows():
    rng = np.random.default_rng(3)
    rows = rng.random((4000, 4))
    good = (rows[:, 1] > 0.5) != (rows[:, 2] > 0.4)
    alone = additive.train(rows[:2000], good[:2000], pairs=0).scores(rows[2000:]) >= 0.5
    paired = additive.train(rows[:2000], good[:2000], pairs=1)
    assert (1, 2) in paired.paired
    assert (alone == good[2000:]).mean() < 0.65
    assert ((paired.scores(rows[2000:]) >= 0.5) == good[2000:]).mean() > 0.95


def test_score_is_the_sum_of_its_tables():
    rng = np.random.default_rng(4)
    rows = rng.random((500, 3))
    model = additive.train(rows, rows.sum(1) > 1.4, rounds=20, pairs=2)
    for row, score in zip(rows[:20], model.scores(rows[:20]), strict=True):
        bins = [int((row[i] >= model.edges[i]).sum()) for i in range(3)]
        total = model.base + sum(model.single[i][bins[i]] for i in range(3))
        total += sum(table[bins[i], bins[j]] for (i, j), table in model.paired.items())
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_values_that_many_rows_share_have_their_own_bins():
    edges = additive.bin_edges(np.concatenate([np.zeros(500), np.linspace(0.001, 0.999, 300), np.ones(200)]))
    bins = np.searchsorted(edges, [0, 0.001, 0.999, 1], side="right")
    assert len(set(bins)) == 4


def test_pair_tree_equals_trying_every_cut():
    rng = np.random.default_rng(6)
    slope, weight = rng.normal(size=(5, 4)), rng.random((5, 4)) + 1

    def best_row(s, w):
        sides = [(s.sum(), w.sum())], *([(s[:k].sum(), w[:k].sum()), (s[k:].sum(), w[k:].sum())] for k in range(1, len(s)))
        return max(sum(a**2 / (b + 1) for a, b in x) for x in sides)

    tried = [
        best_row(s[:k].sum(0), w[:k].sum(0)) + best_row(s[k:].sum(0), w[k:].sum(0))
        for s, w in ((slope, weight), (slope.T, weight.T))
        for k in range(1, len(s))
    ]
    assert additive.tree_of_pairs(slope, weight)[0] == pytest.approx(max(tried))


def made_up(rng, good):
    words = [rng.choice(["tree", "river", "of", "the", "stone", "walking", "a", "green"]) for _ in range(rng.randrange(20, 200))]
    kind = rng.randrange(3)
    if not good and kind == 0:
        words = [x + "%%" for x in words]
    elif not good and kind == 1:
        words = [x.upper() for x in words]
    elif not good:
        words = [x for x in words for _ in range(9)]
    return " ".join(words)


def test_held_out_documents_and_odd_rows(spark):
    rng = random.Random(2)
    truth = {i: rng.random() < 0.7 for i in range(900)}
    rows = [(i, made_up(rng, good)) for i, good in truth.items()]
    odd = [(None, "a b c"), (None, None), (2000, None), (2001, ""), (2002, " \n "), (2003, "x" * 300_000), (0, rows[0][1])]
    docs = spark.createDataFrame([(*x, 7, 0.5) for x in rows + odd], "doc_id long, text string, measures int, score double")
    # Held-out labels are all wrong here, so learning from any of them would show.
    held = F.col("doc_id") % 3 == 0
    labels = [(i, int(good != (i % 3 == 0))) for i, good in truth.items()] + [(1, 1), (None, 1), (5000, 0), (2, None)]
    found = additive.score_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int"), held).collect()
    assert len(found) == len(rows + odd) and all(0 <= r["score"] <= 1 for r in found)
    tested = [r["predicted"] == truth[r["doc_id"]] for r in found if r["held_out"] and r["doc_id"] in truth]
    assert len(tested) > 250 and np.mean(tested) > 0.97
    assert len({r["score"] for r in found if r["doc_id"] in (2000, 2001, 2002)}) == 1


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in additive.score_documents(docs, labels, F.lit(False)).collect()] == [0.5, 0.5]
    assert additive.score_documents(docs.where("false"), labels, F.lit(False)).count() == 0
