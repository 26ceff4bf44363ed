"""Jobs that turn labelled buckets into features, splits and training windows.

The labelled bucket table and the feature table are each checkpointed once
into the session's checkpoint folder, because several fitted values (code
range, scaler, split size) are read from them before the final plan runs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.operators import buckets as B
from fleetlife.operators import features as FT
from fleetlife.operators import splits as S
from fleetlife.operators import windows as W
from fleetlife.plans.telemetry import events
from fleetlife.session import checkpoint_root, scratch_path
from fleetlife.sources import csv_export, window_store

COARSE_STEP = 3
DECIMATE_EVERY = 4


@dataclass
class TrainingData:
    labelled: DataFrame
    features: DataFrame
    code_book: DataFrame
    scaler: FT.Scaler


def training_data_from_events(ev: DataFrame) -> TrainingData:
    """Labelled buckets, the code book, the scaler and the kept feature rows of a set of events."""
    checkpoint_root(ev.sparkSession)
    labelled = B.labelled_buckets(ev).checkpoint(eager=True)
    devices = B.counted_faults(ev).select("device").distinct()
    prepared = FT.training_features(labelled, devices)
    features = prepared.features.checkpoint(eager=True)
    return TrainingData(labelled, features, prepared.code_book, prepared.scaler)


def training_data(spark: SparkSession, root: str) -> TrainingData:
    return training_data_from_events(events(spark, root))


def store_features(data: TrainingData, path: str) -> None:
    """Write the feature table to a new folder, with the code book and scaler that it was made with.

    Both are needed to bring later readings into the same shape.
    """
    spark = data.features.sparkSession
    data.features.select(*FT.FEATURE_COLUMNS).write.parquet(os.path.join(path, "features"))
    data.code_book.write.parquet(os.path.join(path, "code_book"))
    data.scaler.table(spark).write.parquet(os.path.join(path, "scaler"))


def load_features(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, FT.Scaler]:
    """Feature table, code book and scaler of a stored folder."""
    rows = spark.read.parquet(os.path.join(path, "scaler")).collect()
    scaler = FT.Scaler({r["feature"]: (r["min_value"], r["max_value"]) for r in rows})
    return spark.read.parquet(os.path.join(path, "features")), spark.read.parquet(os.path.join(path, "code_book")), scaler


def prepare_training_features(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Scaled, labelled feature rows of every episode long enough to train on.

    They are stored at ``path`` with their code book and scaler, by default in a new folder under the shared one.
    """
    path = path or scratch_path(spark, "training-features")
    store_features(training_data(spark, root), path)
    return load_features(spark, path)[0]


def ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    """The episode table with device and kind replaced by ordinal codes."""
    encoded, _ = FT.ordinal_encode(B.fault_episodes(events(spark, root)))
    return encoded


def scaled_code_book(spark: SparkSession, root: str) -> DataFrame:
    """Each trolley's ordinal code and min-max scaled code."""
    ev = events(spark, root)
    codes = FT.device_codes(B.counted_faults(ev).select("device").distinct())
    return FT.scaled_code_book(B.labelled_buckets(ev), codes)


def feature_scaler_fit(spark: SparkSession, root: str) -> DataFrame:
    """The fitted min-max scaler of the five training features."""
    return training_data(spark, root).scaler.table(spark)


def sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    """Full 30-cycle windows of every episode at stride 3."""
    return W.sliding_windows(training_data(spark, root).features, step=COARSE_STEP)


def count_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per training episode: rows and full windows at stride 1 and 3."""
    return W.count_windows(training_data(spark, root).features, coarse_step=COARSE_STEP)


def episode_split(spark: SparkSession, root: str) -> DataFrame:
    """Whole episodes split into test (a third, rounded down) and train."""
    return S.episode_split(training_data(spark, root).features)


def sample_episodes(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable subsample of three train and two test episodes."""
    return S.sample_episodes(S.episode_split(training_data(spark, root).features))


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """A seeded row-level split of the feature table."""
    return S.split_rows(training_data(spark, root).features)


def windows_from_features(features: DataFrame, spark: SparkSession) -> DataFrame:
    """Split episodes, cut every full 30-step window, and store the train and test window tables.

    Fitting and scoring read the smaller table of ``blocks_from_features``.
    """
    split = S.episode_split(features)
    windows = W.sliding_windows(features.join(split, ["device", "episode"]), carry=["split"])
    path = scratch_path(spark, "windows")
    window_store.write_windows(windows, path)
    return window_store.read_windows(spark, path, windows.schema)


def store_blocks(features: DataFrame, episodes: DataFrame) -> DataFrame:
    """Store the rows of all windows in blocks, with the columns of ``episodes`` (one row for each), and read them back.

    ``n_fit``, given for an episode, is turned into the number for each block. Fitting scans this table once an epoch.
    """
    spark = features.sparkSession
    carry = [c for c in episodes.columns if c not in ("device", "episode")]
    blocks = W.window_blocks(features.join(episodes, ["device", "episode"]), carry)
    left = F.greatest(F.col("n_fit") - F.col("first_start") + F.lit(1), F.lit(0))
    blocks = blocks.withColumn("n_fit", F.least(left, "n_windows"))
    path = scratch_path(spark, "window-blocks")
    blocks.write.parquet(path)
    return spark.read.schema(blocks.schema).parquet(path)


def blocks_from_features(features: DataFrame) -> DataFrame:
    """Stored blocks of all training and test windows; the last fifth of the training windows is for validation."""
    windows = W.count_windows(features).select("device", "episode", "n_windows")
    episodes = S.episode_split(features).join(windows, ["device", "episode"])
    fitted = S.fitted_windows(episodes.where(F.col("split") == F.lit("train"))).select("device", "episode", "n_fit")
    n_fit = F.coalesce("n_fit", F.lit(0)).cast("long").alias("n_fit")
    tagged = episodes.join(fitted, ["device", "episode"], "left")
    return store_blocks(features, tagged.select("device", "episode", "split", n_fit, F.lit(0).cast("long").alias("fold")))


def blocks_by_device_group(features: DataFrame, groups: int) -> DataFrame:
    """Stored blocks of all windows, none for validation; ``fold`` is the group of the device among those with windows."""
    windows = W.count_windows(features).where("n_windows > 0")
    folds = S.device_groups(windows, groups)
    return store_blocks(features, windows.join(folds, "device").select("device", "episode", "fold", F.col("n_windows").alias("n_fit")))


def targets_from_features(features: DataFrame) -> DataFrame:
    """Key, split and target of every training window; what needs no matrix reads these instead of the stored windows."""
    return W.window_targets(features).join(S.episode_split(features), ["device", "episode"])


def training_windows(spark: SparkSession, root: str) -> DataFrame:
    return windows_from_features(training_data(spark, root).features, spark)


def training_window_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Every full 30-step window with its split, feature matrix and target."""
    return training_windows(spark, root).select(*W.WINDOW_KEY, "split", "x", "y")


def decimate_windows(spark: SparkSession, root: str) -> DataFrame:
    """Training windows thinned to every fourth step."""
    return W.decimate_windows(training_windows(spark, root), DECIMATE_EVERY)


def validation_tail(spark: SparkSession, root: str) -> DataFrame:
    """The last fifth of the training windows held out for validation."""
    targets = targets_from_features(training_data(spark, root).features)
    return S.validation_tail(targets.where(F.col("split") == F.lit("train")))


def window_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Training windows per serving horizon of their target."""
    return W.window_band_counts(targets_from_features(training_data(spark, root).features))


def export_windows(spark: SparkSession, root: str) -> DataFrame:
    """Store window keys partitioned by size and split, rewrite them once, and read them back."""
    windows = targets_from_features(training_data(spark, root).features)
    path = scratch_path(spark, "window-keys")
    window_store.export_keys(windows, path, W.SIZE)
    window_store.export_keys(windows, path, W.SIZE)
    return window_store.load_keys(spark, path, W.SIZE)


def attach_window_features(spark: SparkSession, root: str) -> DataFrame:
    """Stored window keys joined back to their feature rows, one row per step."""
    data = training_data(spark, root)
    windows = targets_from_features(data.features)
    path = scratch_path(spark, "window-keys")
    window_store.export_keys(windows, path, W.SIZE)
    keys = window_store.load_keys(spark, path, W.SIZE)
    return W.attach_window_features(keys, data.features)


def write_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Labelled buckets written as CSV with a header into a new folder and read back."""
    labelled = B.labelled_buckets(events(spark, root))
    path = scratch_path(spark, "labelled-csv")
    csv_export.write_csv(labelled, path)
    return csv_export.read_csv(spark, path, labelled.schema)

