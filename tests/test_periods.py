"""Buckets of many periods against bucketing a copy of the readings for each."""

from datetime import datetime, timedelta

import numpy as np

from fleetlife.operators import buckets as B
from fleetlife.operators.periods import period_bucket_means
from fleetlife.operators.requests import events_in_period

T0 = datetime(2024, 3, 4)


def test_periods_have_their_own_anchors(spark):
    rng = np.random.default_rng(1)
    signals = ["TEMPERATURE", "HUMIDITY", "BATTERY_PERCENTAGE", "BATTERY_TEMPERATURE", "OTHER"]
    at = lambda s: T0 + timedelta(seconds=float(s))
    # Made-up readings over two days, some of them null, more than one at a time, and a device that nobody asks for.
    rows = [
        (f"d{i % 3}", at(s), "meas", signals[rng.integers(5)], None if i % 97 == 0 else float(rng.random()))
        for i, s in enumerate(rng.integers(0, 172_800, 6000) // 7 * 7)
    ]
    events = spark.createDataFrame(rows, "device string, ts timestamp, kind string, signal string, value double")
    spans = [(0, 172_800), (33, 90_000), (40, 90_000), (86_390, 86_410), (86_395, 172_800), (5000, 4000), (200_000, 300_000)]
    periods = [(n, f"d{d}", at(a), at(b)) for n, (a, b) in enumerate(spans) for d in (0, 1)]
    periods = spark.createDataFrame(periods, "request_id long, device string, start_ts timestamp, end_ts timestamp")
    keys = ["request_id", "device"]
    found = period_bucket_means(events, periods, keys)
    want = B.bucket_means(events_in_period(events, periods), keys).select(*found.columns)
    plain = lambda df: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)
    assert plain(found) == plain(want)
    assert {r["request_id"] for r in found.select("request_id").distinct().collect()} == {0, 1, 2, 3, 4}
