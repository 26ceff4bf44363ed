"""Metrics on a hand-worked table of targets and predictions, and bootstrap edge cases."""

import numpy as np
import pytest

from fleetlife.operators import metrics as M

Y = [1000, 1000, 3600, 7200, 7200, 10800, 20000, 20000]
P = [1010, 990, 3600, 7800, 6500, 10900, 21200, 18700]


@pytest.fixture()
def preds(spark):
    rows = [(f"d{i}", 1, i, float(y), float(p)) for i, (y, p) in enumerate(zip(Y, P))]
    return spark.createDataFrame(rows, "device string, episode long, window_start long, y double, p double")


def test_banded_rmse(preds):
    got = {r["band"]: (r["n"], r["rmse"]) for r in M.banded_rmse(preds).collect()}
    assert got["all"][0] == 8 and got["all"][1] == pytest.approx(706.2400, abs=1e-4)
    assert got["mid"][0] == 4 and got["mid"][1] == pytest.approx(463.6809, abs=1e-4)
    assert got["last"][0] == 3 and got["last"][1] == pytest.approx(8.1650, abs=1e-4)


def test_banded_loss(preds):
    got = {r["band"]: r["loss"] for r in M.banded_loss(preds).collect()}
    assert got["all"] == pytest.approx(45871262.5)
    assert got["mid"] == pytest.approx(49092500.0)
    assert got["last"] == pytest.approx(53366.6667, abs=1e-3)
    assert M.asymmetric_loss(preds).first()["loss"] == pytest.approx(45871262.5)


def test_empty_band_is_null(spark):
    df = spark.createDataFrame([(20000.0, 19000.0)], "y double, p double")
    got = {r["band"]: (r["n"], r["rmse"]) for r in M.banded_rmse(df).collect()}
    assert got["last"] == (0, None)


def splitmix64(x):
    mask = 2**64 - 1
    x = ((x ^ (x & mask) >> 30) & mask) * 0xBF58476D1CE4E5B9 & mask
    x = (x ^ x >> 27) * 0x94D049BB133111EB & mask
    return x ^ x >> 31


def test_bootstrap_constant_and_zero_residuals(spark):
    const = spark.createDataFrame([(f"k{i}", 100.0, 90.0) for i in range(20)], "k string, y double, p double")
    for fn in (M.bootstrap_ratios, M.bootstrap_ratios_poisson):
        got = {(r["band"], r["level"]): (r["lo_ratio"], r["hi_ratio"]) for r in fn(const, ["k"], n_boot=50).collect()}
        assert got[("all", 0.1)] == pytest.approx((1.0, 1.0))
        assert got[("last", 0.05)] == pytest.approx((1.0, 1.0))
        assert got[("mid", 0.01)] == (None, None)
    zero = spark.createDataFrame([(f"k{i}", 100.0, 100.0) for i in range(5)], "k string, y double, p double")
    got = {(r["band"], r["level"]): (r["lo_ratio"], r["hi_ratio"]) for r in M.bootstrap_ratios(zero, ["k"], n_boot=20).collect()}
    assert got[("all", 0.1)] == (None, None)


def test_bootstraps_match_the_normal_approximation(spark):
    rng = np.random.default_rng(0)
    y, r = rng.uniform(0, 20000, 20000), rng.normal(200, 500, 20000)
    rows = [(i, float(a), float(a - b)) for i, (a, b) in enumerate(zip(y, r))]
    df = spark.createDataFrame(rows, "k long, y double, p double")
    bands = {"all": y >= 0, "mid": (y >= 3600) & (y <= 10800), "last": y <= 3600}
    z = {0.1: 1.645, 0.05: 1.96, 0.01: 2.576}
    for fn in (M.bootstrap_ratios, M.bootstrap_ratios_poisson):
        for row in fn(df, ["k"]).collect():
            own = r[bands[row["band"]]]
            half = z[row["level"]] * own.std() / (len(own) ** 0.5 * abs(own.mean()))
            assert row["n"] == len(own)
            assert row["lo_ratio"] == pytest.approx(1 - half, abs=0.3 * half)
            assert row["hi_ratio"] == pytest.approx(1 + half, abs=0.3 * half)


def test_poisson_counts_are_not_capped():
    assert M.poisson_one(np.array([0.0, 0.5, 1 - 2.0**-53])).tolist()[:2] == [0, 1]
    assert M.poisson_one(np.array([1 - 2.0**-53]))[0] > 15


def test_poisson_weights_from_the_table_are_exact():
    table = M.poisson_table()
    hashes = np.random.default_rng(3).integers(0, 2**64, 300, dtype=np.uint64)
    weights = M.poisson_weights(hashes, 1000, table)
    draws = M.hashed_draws(hashes, 1000)
    assert int(draws[0, 0]) == splitmix64(int(hashes[0]) + 0x9E3779B97F4A7C15)
    assert (weights == M.poisson_one(M.unit_numbers(draws))).all()
    assert (table[(draws >> np.uint64(48)).astype(np.int64)] < 0).any()


def test_poisson_bootstrap_does_not_depend_on_partitions(spark):
    rows = [(i, float(i * 37 % 15000), float(i * 91 % 14000)) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, y double, p double")
    one, many = (M.bootstrap_ratios_poisson(df.repartition(n), ["k"], n_boot=40).orderBy("band", "level").collect() for n in (1, 7))
    for a, b in zip(one, many, strict=True):
        assert tuple(a)[:3] == tuple(b)[:3] and tuple(a)[3:] == pytest.approx(tuple(b)[3:], rel=1e-9)


def test_best_candidate_prefers_lower_last_hour_then_smaller_id(spark):
    rows = [(c, float(y), float(y + d)) for c, d in ((0, 50), (1, 10), (2, 10)) for y in (100, 5000)]
    df = spark.createDataFrame(rows, "candidate long, y double, p double")
    assert M.best_candidate(df).first()["candidate"] == 1


def test_chunks_agree_on_how_draws_are_divided():
    sizes = np.array([500, 0, 20, 3000, 1480])
    draws = np.stack([M.chunk_draws(sizes, chunk, 4000, [7, 1]) for chunk in range(5)])
    assert (draws.sum(0) == 5000).all() and (draws[1] == 0).all()
    share = sizes / 5000
    assert draws.mean(1) == pytest.approx(sizes, rel=0.05)
    assert draws.std(1) == pytest.approx(np.sqrt(5000 * share * (1 - share)), rel=0.1)
