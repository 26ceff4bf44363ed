"""Data-quality profiles of raw points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.functions import columns as C
from fleetlife.sources.tables import POINT_COLUMNS

#: Channels whose bucket means a model is fed.
CHANNELS = ["temperature", "humidity", "battery", "battery_temperature"]


def telemetry_quality_report(points: DataFrame) -> DataFrame:
    """Per trolley: points, relevant points, faults, counted faults, missing values, exact repeats, late rows.

    Exact repeats are counted as rows minus distinct rows over all eight
    columns: a first aggregation per distinct row (map-side combined) gives
    each row's multiplicity, and the second sums per device. Both are plain
    hash aggregations, so a hot device is pre-aggregated before its shuffle.
    """
    m = F.col("_measurement")
    value = F.col("_value")
    relevant = C.is_relevant(m)
    fault = relevant & m.contains(F.lit(C.FAULT_PREFIX))
    counted = fault & (value.isNull() | (value != F.lit(0.0)))
    missing = relevant & (value.isNull() | F.isnan(value))
    outside = (F.col("_time") < F.col("_start")) | (F.col("_time") >= F.col("_stop"))
    per_row = points.groupBy(*POINT_COLUMNS).agg(F.count(F.lit(1)).alias("_mult"))
    mult = F.col("_mult")

    def flag(cond):
        return F.sum(F.when(cond, mult).otherwise(F.lit(0)))

    return per_row.groupBy(C.device_id(F.col("ns")).alias("device")).agg(
        F.sum(mult).cast("long").alias("n_points"),
        flag(relevant).cast("long").alias("n_relevant"),
        flag(fault).cast("long").alias("n_faults"),
        flag(counted).cast("long").alias("n_counted"),
        flag(missing).cast("long").alias("n_missing"),
        (F.sum(mult) - F.count(F.lit(1))).cast("long").alias("n_repeats"),
        flag(outside).cast("long").alias("n_outside"),
    )


def input_drift(buckets: DataFrame, books: DataFrame, scalers: DataFrame) -> DataFrame:
    """Per model, channel and UTC day: how many bucket means lie outside the range that the model was trained on.

    Only complete buckets of the devices in the model's code book count; a mean on a bound is within.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("mean")) for c in CHANNELS])).alias("each")
    known = books.select("model_id", "model_version", "device").distinct()
    means = buckets.dropna(subset=CHANNELS).select("device", F.to_date("bucket_ts").alias("day"), each).select("device", "day", "each.*")
    key = ["model_id", "model_version", "feature"]
    return means.join(known, "device").join(scalers, key).groupBy(*key, "day").agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.count(F.when(F.col("mean") < F.col("min_value"), 1)).alias("n_below"),
        F.count(F.when(F.col("mean") > F.col("max_value"), 1)).alias("n_above"),
        F.min("mean").alias("lowest"),
        F.max("mean").alias("highest"),
    )
