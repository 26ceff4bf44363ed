"""Jobs on the scoring side: stored bundles, known devices, latest windows and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions import columns as C
from fleetlife.operators import buckets as B
from fleetlife.operators import features as FT
from fleetlife.operators import intervals as I
from fleetlife.operators import requests as R
from fleetlife.operators import windows as W
from fleetlife.plans.telemetry import events
from fleetlife.session import ensure_utc, scratch_path
from fleetlife.sources import bundle, tables

BUNDLE = FT.BUNDLE
DEFAULT_BUNDLE = (1, 1)


def code_books(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "model_codebooks")


def known_devices(spark: SparkSession, root: str) -> DataFrame:
    """Per stored bundle, the code-book devices that have scoring buckets, with bucket counts."""
    means = B.device_bucket_means(events(spark, root))
    counts = means.groupBy("device").agg(
        F.count(F.lit(1)).alias("n_buckets"), F.count(F.when(B.is_complete(), 1)).alias("n_complete")
    )
    book = code_books(spark, root).select(*BUNDLE, "device").distinct()
    return book.join(counts, "device").select(*BUNDLE, "device", "n_buckets", "n_complete")


def scoring_features_for(spark: SparkSession, root: str, model_id: int, model_version: int) -> DataFrame:
    """Complete buckets of a bundle's known devices, scaled with its stored scaler and code book."""
    means = B.device_bucket_means(events(spark, root))
    book = code_books(spark, root).where((F.col("model_id") == model_id) & (F.col("model_version") == model_version))
    scalers = tables.read_table(spark, root, "model_scalers")
    return FT.scoring_features(means, book, scalers, ["device"])


def prepare_scoring_features(spark: SparkSession, root: str) -> DataFrame:
    """Scaled complete buckets of every device of bundle (1, 1)."""
    return scoring_features_for(spark, root, *DEFAULT_BUNDLE).select("device", "bucket_ts", *C.FEATURES)


def latest_window(spark: SparkSession, root: str) -> DataFrame:
    """The 30 newest scaled complete buckets of each known device of bundle (1, 1)."""
    latest = W.latest_rows(prepare_scoring_features(spark, root), ["device"])
    return latest.select("device", "pos", "bucket_ts", *C.FEATURES)


def latest_scoring_windows(spark: SparkSession, root: str) -> DataFrame:
    """One scoring matrix per known device of bundle (1, 1): its latest full window."""
    return W.latest_matrix(latest_window(spark, root), ["device"])


def request_devices(spark: SparkSession, root: str) -> DataFrame:
    """Per job request and trolley: are the period, the source and the model usable?"""
    ensure_utc(spark)
    return R.request_devices(
        tables.read_table(spark, root, "job_requests"),
        events(spark, root),
        tables.read_table(spark, root, "export_lines").select("file_name"),
        code_books(spark, root),
    )


def request_scoring_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per predict request and known trolley, the latest full scaled window inside the request's period."""
    ensure_utc(spark)
    return R.request_scoring_windows(
        tables.read_table(spark, root, "job_requests"),
        events(spark, root),
        code_books(spark, root),
        tables.read_table(spark, root, "model_scalers"),
    )


def calibration_table(spark: SparkSession, root: str) -> DataFrame:
    """Stored range ratios by horizon and confidence level, with their widths."""
    return I.calibration_table(tables.read_table(spark, root, "model_ranges"))


def save_and_load_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Store every model twice (the second save replaces the first), load each by id and version, and count its rows."""
    names = {"codebooks": "n_devices", "ranges": "n_ranges", "scalers": "n_scaler_rows"}
    given = bundle.Bundle(**{part: tables.read_table(spark, root, f"model_{part}") for part in names})
    keys = given.codebooks.select(*BUNDLE).union(given.ranges.select(*BUNDLE)).union(given.scalers.select(*BUNDLE)).distinct()
    store = scratch_path(spark, "bundles")
    counts = None
    for key in keys.orderBy(*BUNDLE).collect():
        for _ in range(2):
            bundle.save_bundle(store, *key, given)
        loaded = bundle.load_bundle(spark, store, *key, with_weights=False)
        for part, name in names.items():
            rows = getattr(loaded, part).select(*BUNDLE, F.lit(name).alias("part"))
            counts = rows if counts is None else counts.unionByName(rows)
    return counts.groupBy(*BUNDLE).agg(*[F.count(F.when(F.col("part") == F.lit(n), 1)).alias(n) for n in names.values()])


# Reference SQL (DuckDB dialect) of the calibration table, used to test it.
CALIBRATION_TABLE_SQL = """SELECT model_id, model_version, horizon, level,
  CASE WHEN abs(level - 0.1) < 1e-12 THEN 'ninety' WHEN abs(level - 0.05) < 1e-12 THEN 'ninetyfive'
       WHEN abs(level - 0.01) < 1e-12 THEN 'ninetynine' END AS name,
  1 - level AS confidence, lo_ratio, hi_ratio, hi_ratio - lo_ratio AS width
FROM model_ranges"""
