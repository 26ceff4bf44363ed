"""The corpus pipeline from documents to sequences, with odd rows among made-up ones."""

import random

import corpus_pipeline


def test_all_stages_with_odd_rows(spark, tmp_path):
    rng = random.Random(11)
    word = lambda: "".join(rng.choices(["la", "mo", "ri", "ten", "so", "qui", "bar"], k=rng.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, text(rng.randint(30, 200)), rng.choice(["en", "fr", None]), rng.choice("ab"), 1) for i in range(200)]
    copied = [(300 + i, rows[5][1], "en", "a", 1) for i in range(20)]
    odd = [(400, None, "en", "a", None), (401, "", None, None, 0), (402, text(30_000), "en", "b", 1), (403, "mail ann@example.org " + text(50), "en", "b", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows + copied + odd, schema).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = set(pieces["doc_id"])
    # Good documents stay, one of each group of copies, and long ones are cut; empty ones are rejected.
    assert kept == {x[0] for x in rows} | {402, 403}
    assert (pieces.groupby("sequence_id")["length"].sum() <= 1024).all()
    assert (pieces["doc_id"] == 402).sum() > 30
