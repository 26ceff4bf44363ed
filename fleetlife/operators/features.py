"""Encoded, scaled and labelled features for training and scoring.

Fitted state (the device code book and the min-max scaler) is a small table;
the scaler's ten numbers are the only values brought to the driver, where
they become literals in the scaling expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.functions import columns as C
from fleetlife.functions.ranking import ordinal_codes
from fleetlife.operators.buckets import EPISODE, keep_long_episodes

MAX_RUL_S = 65000
MIN_ROWS = 400
SCALED_FEATURES = ["code", *C.CHANNEL_COLUMNS]
FEATURE_COLUMNS = ["device", "episode", "cycle", "label", *C.FEATURES]


def ordinal_encode(table: DataFrame, exempt: tuple[str, ...] = ("signal",), book_column: str = "device"):
    """Replace every string column but the exempt ones by its 0-based ordinal code.

    Codes rank the distinct values of each column in binary string order and
    are doubles; a column ``c`` becomes ``c_code`` in place. Returns the
    encoded table and the code book (``value, code``) of ``book_column``.
    """
    encoded = table
    book = None
    for field in table.schema.fields:
        if field.dataType.simpleString() != "string" or field.name in exempt:
            continue
        codes = ordinal_codes(table, field.name, f"{field.name}_code")
        if field.name == book_column:
            book = codes.withColumnRenamed(f"{field.name}_code", "code")
        encoded = encoded.join(codes, field.name, "left")
    order = []
    for field in table.schema.fields:
        is_coded = field.dataType.simpleString() == "string" and field.name not in exempt
        order.append(f"{field.name}_code" if is_coded else field.name)
    return encoded.select(*order), book


def device_codes(episode_devices: DataFrame) -> DataFrame:
    """Code book ``device, code``: each device's rank among the devices that have episodes."""
    return ordinal_codes(episode_devices.select("device"), "device", "code")


@dataclass
class Scaler:
    """A fitted min-max scaler: feature -> (min, max)."""

    bounds: dict[str, tuple[float, float]]

    def column(self, feature: str, source: str | None = None):
        lo, hi = self.bounds[feature]
        x = F.col(source or feature)
        if lo is None or hi is None:
            return F.lit(None).cast("double")
        return C.minmax(x, F.lit(float(lo)), F.lit(float(hi)))

    def table(self, spark) -> DataFrame:
        rows = [(f, lo, hi) for f, (lo, hi) in self.bounds.items()]
        return spark.createDataFrame(rows, "feature string, min_value double, max_value double")


def fit_scaler(table: DataFrame, features: list[str]) -> Scaler:
    """Min and max of each feature over the whole table: one aggregation, one small row to the driver."""
    aggs = []
    for f in features:
        aggs += [F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max")]
    row = table.agg(*aggs).first()
    return Scaler({f: (row[f"{f}__min"], row[f"{f}__max"]) for f in features})


def scaled_code_book(labelled: DataFrame, codes: DataFrame) -> DataFrame:
    """``device, code, code_scaled``, matched by device.

    The scaling range is the smallest and largest code over all labelled
    rows, so a device whose episodes all vanished still has a row and may
    scale outside 0..1.
    """
    bounds = labelled.join(codes, "device").agg(F.min("code").alias("_lo"), F.max("code").alias("_hi")).first()
    lo, hi = bounds["_lo"], bounds["_hi"]
    if lo is None:
        scaled = F.lit(None).cast("double")
    else:
        scaled = C.minmax(F.col("code"), F.lit(float(lo)), F.lit(float(hi)))
    return codes.select("device", "code", scaled.alias("code_scaled"))


@dataclass
class TrainingFeatures:
    features: DataFrame
    code_book: DataFrame
    scaler: Scaler


def training_features(
    labelled: DataFrame,
    episode_devices: DataFrame,
    max_rul_s: float = MAX_RUL_S,
    min_rows: int = MIN_ROWS,
) -> TrainingFeatures:
    """The scaled, labelled feature table that training windows are cut from.

    Scaling is fitted over every labelled row before the length filter (and
    before any split); then only episodes with more than ``min_rows`` rows
    stay. ``cycle`` numbers an episode's buckets by time; the window runs per
    episode over bucket rows, at most one per minute of history.
    """
    codes = device_codes(episode_devices)
    with_code = labelled.join(codes, "device")
    scaler = fit_scaler(with_code, SCALED_FEATURES)
    book = codes.select("device", "code", scaler.column("code").alias("code_scaled"))
    kept = keep_long_episodes(with_code, min_rows)
    cycle = F.row_number().over(Window.partitionBy(*EPISODE).orderBy("bucket_ts")).cast("long")
    features = kept.select(
        *EPISODE,
        cycle.alias("cycle"),
        C.normalise_rul(F.col("rul_s"), max_rul_s).alias("label"),
        scaler.column("code").alias("code_scaled"),
        *[scaler.column(c).alias(c) for c in C.CHANNEL_COLUMNS],
    )
    return TrainingFeatures(features, book, scaler)


def prepared_csv_features(prepared: DataFrame, max_rul_s: float = MAX_RUL_S, min_rows: int = MIN_ROWS) -> DataFrame:
    """Training features from prepared sample-view rows, which already hold bucket means and life.

    An episode is (file_name, engine). Rows with any null channel go first;
    scaling is fitted over all remaining rows of all files, then episodes
    with more than ``min_rows`` rows stay.
    """
    complete = prepared
    for c in C.CHANNEL_COLUMNS:
        complete = complete.where(F.col(c).isNotNull())
    scaler = fit_scaler(complete, ["cart_code", *C.CHANNEL_COLUMNS])
    ep = ["file_name", "engine"]
    long_eps = complete.groupBy(*ep).count().where(F.col("count") > F.lit(min_rows)).select(*ep)
    kept = complete.join(long_eps, ep, "left_semi")
    cycle = F.row_number().over(Window.partitionBy(*ep).orderBy("time", "line_no")).cast("long")
    return kept.select(
        *ep,
        cycle.alias("cycle"),
        C.normalise_rul(F.col("life"), max_rul_s).alias("label"),
        scaler.column("cart_code").alias("code_scaled"),
        *[scaler.column(c).alias(c) for c in C.CHANNEL_COLUMNS],
    )


BUNDLE = ["model_id", "model_version"]


def scaler_bounds(scalers: DataFrame) -> DataFrame:
    """One row per bundle with the stored min and max of each channel as columns."""
    cols = []
    for c in C.CHANNEL_COLUMNS:
        hit = F.col("feature") == F.lit(c)
        cols += [
            F.first(F.when(hit, F.col("min_value")), ignorenulls=True).alias(f"_{c}_lo"),
            F.first(F.when(hit, F.col("max_value")), ignorenulls=True).alias(f"_{c}_hi"),
        ]
    return scalers.groupBy(*BUNDLE).agg(*cols)


def scoring_features(bucket_means: DataFrame, code_books: DataFrame, scalers: DataFrame, keys: list[str]) -> DataFrame:
    """Complete buckets of known devices, scaled with each bundle's stored scaler and code book.

    ``bucket_means`` holds ``keys`` (which include ``device``), ``bucket_ts``
    and the channel means; ``code_books`` is ``model_id, model_version,
    device, code_scaled`` for the bundles wanted. A device is known when it
    equals a code-book device exactly. The per-bundle scaler row joins on the
    bundle key; values outside the stored range are not clipped.
    """
    complete = bucket_means
    for c in C.CHANNEL_COLUMNS:
        complete = complete.where(F.col(c).isNotNull())
    book = code_books.select(*BUNDLE, "device", "code_scaled").dropDuplicates([*BUNDLE, "device"])
    on = [c for c in BUNDLE if c in bucket_means.columns] + ["device"]
    known = complete.join(book, on)
    scaled = known.join(scaler_bounds(scalers), BUNDLE, "left")
    return scaled.select(
        *BUNDLE,
        *[k for k in keys if k not in BUNDLE],
        "bucket_ts",
        "code_scaled",
        *[C.minmax(F.col(c), F.col(f"_{c}_lo"), F.col(f"_{c}_hi")).alias(c) for c in C.CHANNEL_COLUMNS],
    )
