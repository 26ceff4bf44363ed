"""Codes, scaling, event order, serving ranges and residual diagnostics on hand-worked rows."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from fleetlife.functions import columns as C
from fleetlife.operators import events as E
from fleetlife.operators import features as FT
from fleetlife.operators import metrics as M

T0 = datetime(2026, 2, 2)


def test_codes_and_scaled_features(spark):
    rows = [("b", 1, T0 + timedelta(minutes=i), 10.0 + i, 5.0, 80.0, 30.0, 60 * (4 - i)) for i in range(5)]
    rows += [("a", 1, T0, 50.0, 5.0, 90.0, 40.0, 70_000)]
    labelled = spark.createDataFrame(rows, f"device string, episode long, bucket_ts timestamp, {', '.join(f'{c} double' for c in C.CHANNEL_COLUMNS)}, rul_s long")
    devices = spark.createDataFrame([("b",), ("a",), ("c",)], "device string")
    made = FT.training_features(labelled, devices, min_rows=4)
    # The scaler saw all rows; only the episode of more than four rows stays. A trolley without buckets keeps its code.
    assert sorted(map(tuple, made.code_book.collect())) == [("a", 0.0, 0.0), ("b", 1.0, 1.0), ("c", 2.0, 2.0)]
    assert made.scaler.bounds["temperature"] == (10.0, 50.0)
    got = made.features.orderBy("cycle").collect()
    assert [r["cycle"] for r in got] == [1, 2, 3, 4, 5]
    assert tuple(got[1])[3:] == (pytest.approx(180 / 65000), 1.0, pytest.approx(1 / 40), 0.0, 0.0, 0.0)


def test_ordinal_codes_of_every_text_column(spark):
    table = spark.createDataFrame([("b", "x", "kept", 1), ("a", "y", "kept", 2), ("Z", "x", None, 3)], "device string, kind string, signal string, n long")
    encoded, book = FT.ordinal_encode(table)
    assert sorted(map(tuple, encoded.collect()), key=lambda r: r[3]) == [(2.0, 0.0, "kept", 1), (1.0, 1.0, "kept", 2), (0.0, 0.0, None, 3)]
    assert sorted(map(tuple, book.collect())) == [("Z", 0.0), ("a", 1.0), ("b", 2.0)]


def test_timelines_are_newest_first(spark):
    rows = [("a", T0, "meas", "S", 1.0), ("a", T0, "fault", "F", None), ("a", T0 + timedelta(seconds=1), "meas", "S", 2.0), ("b", T0, "meas", "S", None)]
    events = spark.createDataFrame(rows, "device string, ts timestamp, kind string, signal string, value double")
    found = {r["device"]: r for r in E.device_timelines(events).collect()}
    assert [(x["signal"], x["value"]) for x in found["a"]["events"]] == [("S", 2.0), ("S", 1.0), ("F", None)]
    assert (found["a"]["n_events"], found["a"]["n_faults"], found["b"]["n_faults"]) == (3, 1, 0)


def test_residual_quantiles_and_histogram(spark):
    rng = np.random.default_rng(5)
    r = np.concatenate([rng.normal(3, 2, 500), np.full(400, 1.5)])
    resid = spark.createDataFrame([(i, float(x)) for i, x in enumerate(r)] + [(-1, None)], "k long, r double").repartition(7)
    qq = M.residual_qq(resid).orderBy("q").collect()
    assert [x["sample_q"] for x in qq] == pytest.approx(np.quantile(r, np.arange(1, 100) / 100))
    assert qq[49]["normal_q"] == pytest.approx(r.mean())
    assert all(x["sample_q"] is None for x in M.residual_qq(resid.where("k < 0")).collect())
    bins = M.residual_histogram(resid.where("k >= 0")).orderBy("bin").collect()
    counts, edges = np.histogram(r, 30)
    assert [x["count"] for x in bins] == counts.tolist() and bins[0]["lo"] == pytest.approx(edges[0])
    assert sum(x["density"] * (x["hi"] - x["lo"]) for x in bins) == pytest.approx(1)
    found = M.residual_normality(resid.where("k >= 0"), ["k"]).first()
    assert found["n"] == 900 and 0.15 < found["ks_d"] < 0.4 and found["ad_a2"] > 10
