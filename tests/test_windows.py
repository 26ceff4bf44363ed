"""Windows over hand-made feature rows: where they start, what they hold and what counts them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlife.functions import columns as C
from fleetlife.operators import splits as S
from fleetlife.operators import windows as W


@pytest.fixture
def features(spark):
    rows = [(device, episode, cycle, (n - cycle) / 100, *[float(cycle + k) for k in range(5)])
            for device, episode, n in (("a", 1, 35), ("a", 2, 30), ("b", 1, 29)) for cycle in range(1, n + 1)]
    return spark.createDataFrame(rows, f"device string, episode long, cycle long, label double, {', '.join(f'{c} double' for c in C.FEATURES)}")


def test_windows_hold_consecutive_rows(features):
    found = {(r["device"], r["episode"], r["window_start"]): r for r in W.sliding_windows(features).collect()}
    assert set(found) == {("a", 1, i) for i in range(1, 7)} | {("a", 2, 1)}
    window = found["a", 1, 3]
    assert [row[0] for row in window["x"]] == [float(i) for i in range(3, 33)]
    assert window["x"][4] == [7.0, 8.0, 9.0, 10.0, 11.0]
    assert window["labels"][0] == 0.32 and window["y"] == 0.03
    assert sorted(r["window_start"] for r in W.sliding_windows(features, step=3).collect()) == [1, 1, 4]
    assert W.sliding_windows(features.where("false")).count() == 0


def test_targets_equal_those_of_the_windows(features):
    columns = ["device", "episode", "window_start", "y"]
    assert sorted(W.window_targets(features).select(columns).collect()) == sorted(W.sliding_windows(features).select(columns).collect())


@pytest.fixture
def long_episode(spark):
    rows = F.col("id").alias("cycle"), (F.lit(600) - F.col("id")).cast("double").alias("label")
    channels = [(F.col("id") + k).cast("double").alias(c) for k, c in enumerate(C.FEATURES)]
    return spark.range(1, 601).select(F.lit("a").alias("device"), F.lit(1).cast("long").alias("episode"), *rows, *channels)


@pytest.mark.parametrize("step", [1, 7])
def test_windows_of_a_long_episode(long_episode, step):
    found = W.sliding_windows(long_episode.withColumn("split", F.lit("test")), step=step, carry=["split"]).orderBy("window_start").collect()
    assert [r["window_start"] for r in found] == list(range(1, 572, step))
    for r in found:
        cycles = range(r["window_start"], r["window_start"] + 30)
        assert r["x"] == [[float(i + k) for k in range(5)] for i in cycles] and r["split"] == "test"
        assert r["labels"] == [600.0 - i for i in cycles] and r["y"] == r["labels"][-1]


def test_attached_rows_of_a_long_episode(long_episode):
    keys = W.window_targets(long_episode).withColumn("split", F.lit("train"))
    repeated = keys.unionByName(keys.where("window_start = 31"))
    rows = W.attach_window_features(repeated, long_episode.where("cycle != 300")).select("window_start", "pos", "cycle", "label").collect()
    starts = [*range(1, 572), 31]
    assert sorted(map(tuple, rows)) == sorted((a, k + 1, a + k, 600.0 - a - k) for a in starts for k in range(30) if a + k != 300)


@pytest.mark.parametrize("kind", ["windows", "steps"])
def test_windows_are_not_shuffled_once_cut(long_episode, kind, capsys):
    keys = W.window_targets(long_episode).withColumn("split", F.lit("train"))
    (W.sliding_windows(long_episode) if kind == "windows" else W.attach_window_features(keys, long_episode)).explain()
    after, cut, _ = capsys.readouterr().out.partition("Generate")
    assert cut and "Exchange" not in after


def test_validation_tail_by_episode_equals_that_by_window(spark):
    sizes = [("a", 1, 4), ("a", 2, 0), ("b", 1, 9), ("c", 1, 3), ("c", 2, 2)]
    episodes = spark.createDataFrame(sizes, "device string, episode long, n_windows long")
    fitted = {tuple(r)[:2]: r["n_fit"] for r in S.fitted_windows(episodes).collect()}
    windows = episodes.select("device", "episode", F.explode(F.expr("slice(sequence(1, 9), 1, int(n_windows))")).alias("window_start"))
    roles = S.validation_tail(windows).where("role = 'fit'").groupBy("device", "episode").count().collect()
    assert {k: n for k, n in fitted.items() if n} == {tuple(r)[:2]: r["count"] for r in roles}


def test_device_groups_differ_by_one_at_most(spark):
    devices = spark.createDataFrame([(f"d{i % 8}",) for i in range(20)], "device string")
    sizes = S.device_groups(devices, 3).groupBy("fold").count().collect()
    assert sorted((r["fold"], r["count"]) for r in sizes) == [(1, 3), (2, 3), (3, 2)]


def test_counts_and_thinned_windows(features):
    counts = {tuple(r)[:2]: tuple(r)[2:] for r in W.count_windows(features).collect()}
    assert counts == {("a", 1): (35, 6, 2), ("a", 2): (30, 1, 1), ("b", 1): (29, 0, 0)}
    thin = W.decimate_windows(W.sliding_windows(features), 4).where("episode = 2").first()
    assert [row[0] for row in thin["x"]] == [1.0, 5.0, 9.0, 13.0, 17.0, 21.0, 25.0, 29.0] and thin["y"] == 0.01


def test_latest_window_is_the_newest_full_one(features):
    timed = features.withColumn("bucket_ts", F.timestamp_seconds(F.col("cycle") * 60))
    keys = ["device", "episode"]
    latest = {tuple(r)[:2]: r for r in W.latest_matrix(W.latest_rows(timed, keys), keys).collect()}
    assert set(latest) == {("a", 1), ("a", 2)}
    assert [row[0] for row in latest["a", 1]["x"]] == [float(i) for i in range(6, 36)]


def test_attached_rows_follow_their_window(features):
    keys = W.window_targets(features).withColumn("split", F.lit("train")).where("window_start = 6")
    rows = W.attach_window_features(keys, features).orderBy("pos").collect()
    assert [(r["pos"], r["cycle"]) for r in rows] == [(i, i + 5) for i in range(1, 31)]


def test_splits_are_whole_disjoint_and_repeatable(spark):
    episodes = spark.createDataFrame([(f"d{i}", k, c) for i in range(10) for k in (1, 2) for c in (1, 2)], "device string, episode long, cycle long")
    split = {tuple(r)[:2]: r["split"] for r in S.episode_split(episodes).collect()}
    assert len(split) == 20 and list(split.values()).count("test") == 6
    assert split == {tuple(r)[:2]: r["split"] for r in S.episode_split(episodes.repartition(7)).collect()}
    kept = S.sample_episodes(S.episode_split(episodes)).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in kept} == {"train": 3, "test": 2}
    windows = episodes.withColumnRenamed("cycle", "window_start")
    roles = [r["role"] for r in S.validation_tail(windows).orderBy("device", "episode", "window_start").collect()]
    assert roles == ["fit"] * 32 + ["validation"] * 8
