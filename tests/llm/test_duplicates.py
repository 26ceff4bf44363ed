"""Near-duplicate documents and vectors against comparing every pair."""

import numpy as np

from fleetlife.llm import embeddings, simhash
from fleetlife.llm.components import connected_components, local_roots


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(500, 500), (7, 7)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {k: 100 for k in range(100, 160)} | {500: 500}


def test_close_fingerprints_are_linked_and_no_others(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 150, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (1500, 3)).astype(np.uint64), axis=1)
    prints = np.unique(np.concatenate([centres, centres[rng.integers(0, 150, 1500)] ^ flips, [np.uint64(0)]]))
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    want = local_roots(len(prints), a, b)
    signed = prints.view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(x,) for x in signed], "print long")).toPandas()
    place = {x: i for i, x in enumerate(signed)}
    got = local_roots(len(prints), links["a"].map(place).to_numpy(int), links["b"].map(place).to_numpy(int))
    assert (got == want).all()
    assert len(links) <= 15 * len(prints)


def test_document_groups_with_odd_rows(spark):
    # Made-up rows: blank texts are alike, one row has no id, and one id occurs twice.
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(5, text), (3, text), (9, text.upper().replace("WORD", "word")), (4, None), (2, ""), (8, " \n"), (None, text)]
    rows += [(6, "quite another text altogether here"), (6, "quite another text altogether here")]
    docs = spark.createDataFrame([(*x, "own") for x in rows], "doc_id long, text string, component_id string")
    got = simhash.near_duplicate_groups(docs).collect()
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(5, 3), (3, 3), (9, 3), (4, 2), (2, 2), (8, 2), (None, 3), (6, 6)}
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 3, 6]
    assert simhash.near_duplicate_groups(docs.where("false")).count() == 0


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 16))
    x = np.concatenate([x, x[:60] + 0.05 * rng.normal(size=(60, 16)), x[:60] + 0.1 * rng.normal(size=(60, 16)), x[:40]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    roots = local_roots(len(x), *np.nonzero(near))
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] + [1.0] * 15), (905, [1.0])]
    short = [(910, [1.0, 0.01]), (911, [1.0, 0.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd + short
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    assert [got[i]["n_links"] for i in range(len(x))] == near.sum(1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == roots.tolist()
    assert all((got[i]["n_links"], got[i]["component_id"]) == (0, i) for i, _ in odd)
    assert [(got[i]["n_links"], got[i]["component_id"]) for i, _ in short] == [(1, 910), (1, 910)]


def test_pairs_at_the_threshold_are_decided_in_double_precision():
    rng = np.random.default_rng(5)
    x = np.linalg.qr(rng.normal(size=(400, 2, 64)).transpose(0, 2, 1))[0]
    # Partners lie closer to the least cosine than single precision can tell.
    cosine = 0.95 + np.linspace(-1e-9, 1e-9, 400)
    y = cosine[:, None] * x[..., 0] + np.sqrt(1 - cosine**2)[:, None] * x[..., 1]
    one, other = embeddings.CoverTree(x[..., 0]), embeddings.CoverTree(y)
    want = (one.x @ other.x.T >= 0.95).sum(1)
    assert 150 < want.sum() < 250
    ones = np.ones(400)
    found = embeddings.link_blocks(one, other, ones, ones, 0.95)[0]
    assert np.rint(found).astype(int).tolist() == want.tolist()
