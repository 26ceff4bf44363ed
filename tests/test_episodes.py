"""Episodes, buckets and labels: a hand-worked case and the fast path against the direct definition."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlife.operators import buckets as B
from fleetlife.operators import events as E
from fleetlife.sources import tables

T0 = datetime(2024, 3, 4)
POINTS = "table_id long, _start timestamp, _stop timestamp, _time timestamp, _value double, _field string, _measurement string, ns string"


def points(spark, rows):
    day = T0 + timedelta(days=1)
    data = [
        (0, T0, day, T0 + timedelta(seconds=s), float(v), "value", m, ns) for s, v, m, ns in rows
    ]
    return spark.createDataFrame(data, POINTS)


def hand_worked(spark):
    a, b = "A.env", "B.env"
    T, H, BP, BT = (f"{s}_MEASUREMENT" for s in ("TEMPERATURE", "HUMIDITY", "BATTERY_PERCENTAGE", "BATTERY_TEMPERATURE"))
    rows = [
        (0, 20, T, a), (10, 40, H, a), (20, 90, BP, a), (30, 30, BT, a), (60, 22, T, a), (61, 24, T, a),
        (70, 42, H, a), (80, 80, BP, a), (90, 32, BT, a), (130, 1, "EV_FAULT_MOTOR", "A.drive.left"),
        (200.5, 26, T, a), (210, 44, H, a), (220, 70, BP, a), (230, 34, BT, a), (240, 1, "EV_FAULT_MOTOR", a),
        (300, 28, T, a), (5, 18, T, b), (15, 1, "EV_STATUS", b),
    ]
    return E.classified_events(points(spark, rows))


def secs(ts):
    return (ts - T0).total_seconds()


def test_hand_worked_labels(spark):
    ev = hand_worked(spark)
    eps = B.fault_episodes(ev)
    counts = {r["episode"]: r["count"] for r in eps.groupBy("episode").count().collect()}
    assert counts == {1: 10, 2: 14}
    assert B.scoring_view(ev).count() == 25
    got = sorted(
        (r["episode"], secs(r["bucket_ts"]), r["temperature"], r["humidity"], r["battery"], r["battery_temperature"], r["rul_s"])
        for r in B.labelled_buckets(ev).collect()
    )
    assert got == [
        (1, 0.0, 21.0, 40.0, 90.0, 30.0, 61),
        (1, 61.0, 24.0, 42.0, 80.0, 32.0, 0),
        (2, 0.0, 21.0, 40.0, 90.0, 30.0, 200),
        (2, 61.0, 24.0, 42.0, 80.0, 32.0, 139),
        (2, 200.5, 26.0, 44.0, 70.0, 34.0, 0),
    ]
    anchored = sorted((r["episode"], secs(r["bucket_ts"]), r["n_rows"], r["n_faults"]) for r in B.anchored_buckets(ev).collect())
    assert anchored == [(1, 0.0, 5, 0), (1, 61.0, 4, 0), (1, 130.0, 1, 1), (2, 0.0, 5, 0), (2, 61.0, 4, 0), (2, 200.5, 5, 1)]


def direct_episode_buckets(ev):
    """The definition taken literally: bucket every materialised episode on its own."""
    eps = B.fault_episodes(ev).withColumn("value", F.when(F.col("kind") == "meas", F.col("meas")).otherwise(F.col("fault")))
    buckets = B.bucket_means(eps, ["device", "episode"])
    return buckets


def rows_of(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def test_runs_close_at_counted_faults(spark):
    ev = hand_worked(spark)
    runs = {(r["device"], secs(r["ts"]), r["kind"]): r["run"] for r in E.number_runs(ev).collect()}
    assert runs[("A", 130.0, "fault")] == 1
    assert runs[("A", 200.5, "meas")] == 2
    assert runs[("A", 240.0, "fault")] == 2
    assert runs[("A", 300.0, "meas")] == 3
    disjoint = B.disjoint_run_buckets(E.number_runs(ev)).collect()
    assert {(r["run"], secs(r["bucket_ts"]), r["rul_s"]) for r in disjoint} == {(1, 0.0, 61), (1, 61.0, 0), (2, 200.5, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_episode_totals_equal_counted_buckets(spark, data_dir, folder):
    ev = E.classified_events(tables.telemetry_points(spark, os.path.join(data_dir, folder)))
    counted = B.anchored_buckets(ev).groupBy("device", "episode").agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_buckets"))
    labelled = B.labelled_buckets(ev).groupBy("device", "episode").agg(
        F.count("*").alias("n_complete"), F.min("bucket_ts").alias("first_ts"), F.max("bucket_ts").alias("last_ts"), F.max("rul_s").alias("max_rul_s")
    )
    want = counted.join(labelled, ["device", "episode"], "left").fillna(0, ["n_complete"])
    found = B.episode_buckets(ev)
    assert rows_of(found.summary(), want.columns) == rows_of(want, want.columns)
    long = {(r["device"], r["episode"]) for r in labelled.where("n_complete > 40").collect()}
    assert {(r["device"], r["episode"]) for r in found.longer_than(40).labelled().collect()} == long
