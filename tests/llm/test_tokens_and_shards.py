"""Token ids against the tokenizer itself, shards by exact round trip, and packing by its own rules."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlife.llm import packing, repair
from fleetlife.llm.tokens import END_ID, WordCachedEncoder, crc32_of, default_tokenizer_path, encode_documents

# Made-up texts with odd white space, marks and a special token written out.
PIECES = [" ", "  ", "a", "b", "'s", "é", "\n", "\t", "1", ".", "　", "\x85", "\x1c", "日", "🙂", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(200)]
    texts += [None, "", "same text", "same text", "word " * 3000, "x" * 20000]
    rows = [(len(texts) - i, text, "mine") for i, text in enumerate(texts)] + [(None, "no id", "mine"), (7, "twice", "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)


def ids_of(tokenizer, text):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4")


def test_cached_ids_equal_the_tokenizers(tokenizer):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(3000)]
    for got, text in zip(encode_documents(WordCachedEncoder(default_tokenizer_path(), 500), texts), texts, strict=True):
        assert got.tolist() == ids_of(tokenizer, text).tolist()


@pytest.mark.parametrize(("n", "kinds"), [(0, 5), (1, 5), (2, 1), (5000, 1), (60000, 40), (60000, 40000), (200000, 70000)])
def test_grammar_round_trip_and_random_access(n, kinds):
    rng = np.random.default_rng(n)
    ids = rng.integers(0, kinds, n).astype(np.uint32)
    grammar = repair.Grammar.of(ids)
    assert (grammar.expand(grammar.symbols) == ids).all()
    # No frequent pair is left without a rule.
    symbols = grammar.symbols.astype(np.uint64)
    assert not len(repair.frequent_pairs(symbols[:-1] << np.uint64(32) | symbols[1:], repair.LEAST_COUNT))
    for a, b in np.sort(rng.integers(0, n + 1, (20, 2)), axis=1):
        assert (grammar.decode(a, b) == ids[a:b]).all()


def test_shards_give_back_every_document(spark, docs, tokenizer, tmp_path):
    path = str(tmp_path / "shards")
    repair.write_shards(docs, path, default_tokenizer_path(), shard_tokens=2000)
    got = sorted(repair.read_shards(spark, path).collect(), key=lambda x: x["start"])
    key = lambda x: (x["doc_id"] is not None, x["doc_id"] or 0, x["text"] is not None, x["text"] or "")
    want, start = [], 0
    for row in sorted(docs.collect(), key=key):
        ids = ids_of(tokenizer, row["text"])
        want.append((row["doc_id"], start, len(ids), crc32_of(ids)))
        start += len(ids)
    assert [tuple(x) for x in got] == want


def test_packed_pieces_fill_sequences_without_gaps(docs, tokenizer):
    rows = packing.pack_documents(docs, default_tokenizer_path()).toPandas()
    texts = {row["doc_id"]: ids_of(tokenizer, row["text"]) for row in docs.where("doc_id <> 7").collect()}
    for row in rows[rows["doc_id"].isin(texts)].itertuples():
        assert crc32_of(texts[row.doc_id][row.start : row.start + row.length]) == row.ids_crc32
        assert row.length == 1024 or row.piece == 0
    for _, one in rows.sort_values("offset").groupby("sequence_id"):
        assert one["offset"].tolist() == (one["length"].cumsum() - one["length"]).tolist()
        assert one["length"].sum() <= 1024
    assert rows["length"].sum() == sum(len(ids_of(tokenizer, x["text"])) for x in docs.collect())
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 1024) + 1


def test_plan_is_close_to_the_lower_bound():
    counts = {length: 1000 + length % 7 for length in range(1, 1025)}
    bins = packing.plan_bins(counts, 1024)
    assert sum(x.count for x in bins) < 1.01 * sum(a * b for a, b in counts.items()) / 1024


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("false")
    assert packing.pack_documents(none, default_tokenizer_path()).count() == 0
    repair.write_shards(none, str(tmp_path / "none"), default_tokenizer_path())
    assert repair.read_shards(spark, str(tmp_path / "none")).count() == 0
