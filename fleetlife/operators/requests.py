"""Job requests: which (request, trolley) pairs are usable, and their scoring inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.operators.features import BUNDLE, scoring_features
from fleetlife.operators.periods import period_bucket_means
from fleetlife.operators.windows import latest_matrix, latest_rows


def request_pairs(requests: DataFrame) -> DataFrame:
    """One row per request and distinct trimmed trolley id (case kept); an empty list gives one null device."""
    ids = F.array_distinct(F.transform("trolley_ids", lambda d: F.trim(d)))
    return requests.select(
        "request_id",
        "route",
        "start_ts",
        "end_ts",
        "csv_no_influx",
        *BUNDLE,
        F.explode_outer(ids).alias("device"),
    )


def events_in_period(events: DataFrame, pairs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Events of each (request, device) pair with ``start_ts <= ts < end_ts``.

    The pair table is small; the equi-join on device carries a range
    condition, and AQE broadcasts the pair side when it is small at run time.
    """
    extra = extra or []
    p = pairs.select("request_id", "device", "start_ts", "end_ts", *extra)
    return (
        events.join(p, "device")
        .where((F.col("ts") >= F.col("start_ts")) & (F.col("ts") < F.col("end_ts")))
        .drop("start_ts", "end_ts")
    )


def request_devices(requests: DataFrame, events: DataFrame, file_names: DataFrame, code_books: DataFrame) -> DataFrame:
    """Per request and trolley: whether the period, the source and the model are usable."""
    pairs = request_pairs(requests)
    train = pairs.where(F.col("route") == F.lit("train"))
    has_data = events_in_period(events, train).select("request_id", "device").distinct().withColumn("_has_data", F.lit(True))
    files = file_names.select(F.col("file_name").alias("csv_no_influx")).distinct().withColumn("_has_file", F.lit(True))
    bundles = code_books.select(*BUNDLE).distinct().withColumn("_has_model", F.lit(True))
    known = code_books.select(*BUNDLE, "device").distinct().withColumn("_known", F.lit(True))
    route = F.col("route")
    source_ok = (
        F.when(route == F.lit("train"), F.coalesce(F.col("_has_data"), F.lit(False)))
        .when(route == F.lit("train_service"), F.coalesce(F.col("_has_file"), F.lit(False)))
        .when(route == F.lit("predict"), F.coalesce(F.col("_has_model"), F.lit(False)))
        .otherwise(F.lit(False))
    )
    in_codebook = F.when(
        (route == F.lit("predict")) & F.col("device").isNotNull(), F.coalesce(F.col("_known"), F.lit(False))
    )
    return (
        pairs.join(has_data, ["request_id", "device"], "left")
        .join(files, "csv_no_influx", "left")
        .join(bundles, BUNDLE, "left")
        .join(known, [*BUNDLE, "device"], "left")
        .select(
            "request_id",
            "route",
            "device",
            (F.col("start_ts") < F.col("end_ts")).alias("period_ok"),
            source_ok.alias("source_ok"),
            in_codebook.alias("in_codebook"),
        )
    )


def request_windows(
    requests: DataFrame, events: DataFrame, code_books: DataFrame, scalers: DataFrame, size: int = 30, width_s: float = 60
) -> DataFrame:
    """For each predict request and known trolley, the latest full window of scaled buckets in its period.

    Each (request, device) pair is bucketed on its own, because a period
    that starts mid-history shifts the anchors.
    """
    known = code_books.select(*BUNDLE, "device").distinct()
    pairs = request_pairs(requests.where(F.col("route") == F.lit("predict"))).join(known, [*BUNDLE, "device"])
    meas = events.where(F.col("kind") == F.lit("meas"))
    keys = ["request_id", *BUNDLE, "device"]
    means = period_bucket_means(meas, pairs, keys, width_s)
    scaled = scoring_features(means, code_books, scalers, keys)
    return latest_matrix(latest_rows(scaled, keys, size), keys)


def request_scoring_windows(requests: DataFrame, events: DataFrame, code_books: DataFrame, scalers: DataFrame) -> DataFrame:
    """The scoring matrix of each request and known trolley, with the time of its newest bucket."""
    return request_windows(requests, events, code_books, scalers).select("request_id", "device", "last_ts", "x")
