"""Anchored buckets against a brute-force scan, on built rows with odd cases."""

from datetime import datetime, timedelta

import numpy as np

from fleetlife.operators import anchors
from fleetlife.operators.anchors import assign_anchors

T0 = datetime(2024, 3, 4)


def brute_force(times: list[float], width: float) -> dict[float, float]:
    """Anchor of every distinct time, by the literal rule."""
    anchor = None
    out = {}
    for t in sorted(set(times)):
        if anchor is None or t > anchor + width:
            anchor = t
        out[t] = anchor
    return out


def to_ts(seconds: float) -> datetime:
    return T0 + timedelta(microseconds=round(seconds * 1_000_000))


def run(spark, rows, width=60, chunk_s=3600, probe=False):
    schema = "key string, ts timestamp, is_probe boolean"
    df = spark.createDataFrame([(k, to_ts(s), p) for k, s, p in rows], schema)
    out = assign_anchors(df, ["key"], width_s=width, chunk_s=chunk_s, probe="is_probe" if probe else None)
    got = {}
    for r in out.collect():
        b = None if r["bucket_ts"] is None else (r["bucket_ts"] - T0).total_seconds()
        got[(r["key"], round((r["ts"] - T0).total_seconds(), 6), r["is_probe"] if probe else False)] = b
    return got


def test_hand_worked_edges(spark):
    # 60 s after the anchor is still in; 61 s opens a new bucket; equal times share one.
    rows = [("A", s, False) for s in (0, 10, 20, 30, 60, 61, 70, 80, 90, 130, 130)]
    got = run(spark, rows)
    assert got[("A", 60.0, False)] == 0.0
    assert got[("A", 61.0, False)] == 61.0
    assert got[("A", 130.0, False)] == 130.0


def test_matches_brute_force_across_chunks(spark):
    rng = np.random.default_rng(3)
    rows = []
    expected = {}
    # A hot key streaming every few seconds over many small chunks, a sparse
    # key with long gaps, repeated timestamps and a key with a single row.
    for key, n, spacing in (("hot", 3000, 4.0), ("sparse", 200, 200.0), ("lone", 1, 1.0)):
        times = np.cumsum(rng.exponential(spacing, size=n)).round(3)
        times = np.concatenate([times, times[: n // 10]])
        for t in times:
            rows.append((key, float(t), False))
        expected.update({(key, float(t), False): a for t, a in brute_force(list(map(float, times)), 60).items()})
    got = run(spark, rows, chunk_s=90)
    assert got == expected


def test_probes_get_last_anchor(spark):
    rows = [("A", s, False) for s in (100, 150, 170, 400)]
    rows += [("A", 50, True), ("A", 165, True), ("A", 170, True), ("A", 1000, True), ("B", 5, True)]
    got = run(spark, rows, chunk_s=120, probe=True)
    assert got[("A", 50.0, True)] is None
    assert got[("A", 165.0, True)] == 100.0
    assert got[("A", 170.0, True)] == 170.0
    assert got[("A", 1000.0, True)] == 400.0
    assert got[("B", 5.0, True)] is None
    assert got[("A", 170.0, False)] == 170.0


def test_independent_of_partitioning(spark):
    rng = np.random.default_rng(5)
    times = np.cumsum(rng.exponential(7.0, size=800)).round(2)
    rows = [("K", float(t), False) for t in times]
    a = run(spark, rows, chunk_s=300)
    b = run(spark, list(reversed(rows)), chunk_s=1800)
    assert a == b


def test_crowded_chunks_are_cut_and_rows_keep_their_readings(spark, monkeypatch):
    rng = np.random.default_rng(8)
    times = np.cumsum(rng.exponential(9.0, size=2000)).round(1)
    times = np.concatenate([times, times[:500]])
    rows = [("K", to_ts(float(t)), i) for i, t in enumerate(times)] + [("L", to_ts(5.0), None)]
    monkeypatch.setattr(anchors, "CHUNK_ROWS", 150)
    sizes = anchors._in_chunks(spark.createDataFrame(rows, "key string, ts timestamp, i int").selectExpr("key", "unix_micros(ts) _us"), ["key"], 86_400_000_000)
    assert sizes.groupBy("key", "_chunk").count().agg({"count": "max"}).first()[0] < 450
    got = assign_anchors(spark.createDataFrame(rows, "key string, ts timestamp, i int"), ["key"], carry=["i"]).collect()
    want = brute_force([float(t) for t in times], 60)
    assert {r["i"]: (r["bucket_ts"] - T0).total_seconds() for r in got} == {i: want[float(t)] for i, t in enumerate(times)} | {None: 5.0}
    assert len(got) == len(rows)
