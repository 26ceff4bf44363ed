"""Merkle manifests against a plain calculation, and on odd rows."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from fleetlife.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def plain_hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    texts = [None if row[x] is None else str(row[x]) for x in manifest.COLUMNS]
    return plain_hash(*("-" if x is None else f"{len(x.encode())}:{x}" for x in texts))


def plain_tree(nodes):
    """Top digest, and each node's siblings on the way to it."""
    proofs, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 2):
            for k in held[i]:
                proofs[k] += nodes[i + 1 : i + 2]
            for k in held[i + 1] if i + 1 < len(nodes) else []:
                proofs[k].append(nodes[i])
        held = [sum(held[i : i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [plain_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def plain_report(rows):
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        mine = [r for r in rows if r["lang"] == lang]
        mine.sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, plain_leaf(r)))
        trees[lang] = mine, *plain_tree([plain_leaf(r) for r in mine])
    root, upper = plain_tree([trees[lang][1] for lang in langs])
    return sorted(
        (str(r["doc_id"]), plain_leaf(r), top, root, plain_hash(*proof, *rest))
        for (mine, top, proofs), rest in zip(trees.values(), upper, strict=True)
        for r, proof in zip(mine, proofs, strict=True)
    )


@pytest.fixture
def rows():
    big = [(3 * i + 5, "s", "en", i, f"text {i}") for i in range(2500)]
    return big + [
        (None, None, "en", None, None),
        (None, "s", "en", 1, "x"),
        (8, "s", "en", 2, "text 1"),
        (8, "t", "en", 1, ""),
        (-70, "s", "fr", 4, "né\n" * 9),
        (1 << 40, "s", "fr", 4, "a"),
        (6, "s", None, 4, "a"),
        (7, "s", "", 4, "a"),
        (9, "s", "Zz", 4, "ß" * 5000),
    ]


def test_manifest_equals_plain_tree(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.tamper_report(spark, str(tmp_path)).collect()
    want = plain_report(docs.collect())
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got) == want
    for row in got:
        changed = row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0
        assert row["verified"] == (not changed)


def test_changed_and_unknown_rows_are_not_verified(spark, rows):
    docs = spark.createDataFrame(rows[:50], SCHEMA).withColumn("proof", F.lit("a column of the user"))
    stored = manifest.build_manifest(docs)
    assert manifest.verify_rows(docs, stored).where("verified").count() == 50
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 5, "other").otherwise(F.col("text")))
    assert [r["doc_id"] for r in manifest.verify_rows(changed, stored).where("not verified").collect()] == [5]
    new = spark.createDataFrame([(1, "s", "en", 0, "")], SCHEMA)
    assert not manifest.verify_rows(new, stored).first()["verified"]


def test_empty_and_single(spark, rows):
    docs = spark.createDataFrame(rows[:1], SCHEMA)
    only = manifest.build_manifest(docs).first()
    assert only["digest"] == only["subroot"] == only["root"] and only["proof"] == []
    assert manifest.build_manifest(docs.where("false")).count() == 0
