"""Checks on stored models in use, on hand-made rows."""

import datetime
from fleetlife.operators.quality import input_drift


def test_drift_counts_means_outside_the_trained_range(spark):
    at = lambda day, hour: datetime.datetime(2024, 5, day, hour, tzinfo=datetime.timezone.utc)
    means = [("a", at(1, 0), 10.0, 1.0, 1.0, 1.0), ("a", at(1, 23), 9.5, 1.0, 1.0, 1.0), ("b", at(1, 5), 20.5, 1.0, 1.0, 1.0),
             ("a", at(2, 0), 15.0, 1.0, 1.0, 1.0), ("a", at(3, 0), 99.0, None, 1.0, 1.0), ("c", at(1, 0), 99.0, 1.0, 1.0, 1.0)]
    buckets = spark.createDataFrame(means, "device string, bucket_ts timestamp, temperature double, humidity double, battery double, battery_temperature double")
    books = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (2, 1, "a")], "model_id long, model_version long, device string")
    scalers = spark.createDataFrame([(m, 1, "temperature", 10.0, 20.0) for m in (1, 2)],
                                    "model_id long, model_version long, feature string, min_value double, max_value double")
    got = {(r["model_id"], r["day"].day): tuple(r)[4:] for r in input_drift(buckets, books, scalers).collect()}
    assert got == {(1, 1): (3, 1, 1, 9.5, 20.5), (1, 2): (1, 0, 0, 15.0, 15.0), (2, 1): (2, 1, 0, 9.5, 10.0), (2, 2): (1, 0, 0, 15.0, 15.0)}
