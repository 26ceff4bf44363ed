"""Jobs that predict with stored models and check them against the failures on record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.functions import columns as C
from fleetlife.model.recurrent import MAX_RUL_S
from fleetlife.model.stored import score_stored
from fleetlife.operators import buckets as B
from fleetlife.operators import features as FT
from fleetlife.operators import intervals as I
from fleetlife.operators import metrics as M
from fleetlife.operators import quality as Q
from fleetlife.operators import requests as R
from fleetlife.operators import windows as W
from fleetlife.plans.telemetry import events
from fleetlife.session import ensure_utc, scratch_path
from fleetlife.sources import tables

BUNDLE = FT.BUNDLE
EPISODE = [*BUNDLE, "device", "episode"]


def _books_with_weights(spark: SparkSession, root: str, wanted: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Code books of the models whose networks are stored, and those networks; only of ``wanted`` models, if given."""
    weights = tables.read_table(spark, root, "model_weights")
    if wanted is not None:
        weights = weights.join(wanted.select(*BUNDLE).distinct(), BUNDLE, "left_semi")
    books = tables.read_table(spark, root, "model_codebooks")
    return books.join(weights.select(*BUNDLE).distinct(), BUNDLE, "left_semi"), weights


def predict_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Remaining life of every trolley of every stored model's code book, with 90, 95 and 99 % ranges.

    Each trolley is scored on its latest full window, scaled by the model's own
    scaler and code book. Models without stored weights give no rows.
    """
    ensure_utc(spark)
    books, weights = _books_with_weights(spark, root)
    known = events(spark, root).join(books.select("device").distinct(), "device", "left_semi")
    scaled = FT.scoring_features(B.device_bucket_means(known), books, tables.read_table(spark, root, "model_scalers"), ["device"])
    keys = [*BUNDLE, "device"]
    latest = W.latest_matrix(W.latest_rows(scaled, keys), keys)
    scored = score_stored(latest, weights, [*keys, "last_ts"], W.SIZE)
    return I.apply_ranges(scored, tables.read_table(spark, root, "model_ranges"), ["device", "last_ts"])


def request_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Answers to all predict requests: remaining life and ranges per requested trolley that the model knows."""
    ensure_utc(spark)
    columns = ["request_id", *BUNDLE, "trolley_ids", "start_ts", "end_ts"]
    jobs = tables.read_table(spark, root, "job_requests").where(F.col("route") == F.lit("predict")).select(*columns)
    requests = jobs.unionByName(tables.read_table(spark, root, "predict_requests").select(*columns))
    books, weights = _books_with_weights(spark, root, requests)
    requests = requests.withColumns({"route": F.lit("predict"), "csv_no_influx": F.lit(None).cast("string")})
    windows = R.request_windows(requests, events(spark, root), books, tables.read_table(spark, root, "model_scalers"))
    keys = ["request_id", "device", "last_ts"]
    scored = score_stored(windows, weights, [*BUNDLE, *keys], W.SIZE)
    ranged = I.apply_ranges(scored, tables.read_table(spark, root, "model_ranges"), keys)
    return ranged.select(*keys, "rul_s", "horizon", "level", "lo_s", "hi_s")


def scored_history(spark: SparkSession, root: str) -> DataFrame:
    """Every full window of every episode on record, scored by each stored model that knows its trolley.

    ``y`` is the true remaining life at the window's last bucket, at most
    ``MAX_RUL_S``; ``next_y`` is that of the next window, null for the last one.
    """
    ensure_utc(spark)
    books, weights = _books_with_weights(spark, root)
    known = events(spark, root).join(books.select("device").distinct(), "device", "left_semi")
    return score_episodes(B.episode_buckets(known), books, tables.read_table(spark, root, "model_scalers"), weights)


def score_episodes(found: B.EpisodeBuckets, books: DataFrame, scalers: DataFrame, weights: DataFrame) -> DataFrame:
    """Predictions ``p`` for the windows of all episodes, with ``y`` and ``next_y``.

    Episodes of a trolley share its history, so each window of the history is scored once and looked up by all of
    them. Only the window that ends in the bucket which a fault cuts is scored for its episode alone.
    """
    of_device = [*BUNDLE, "device"]
    history = FT.scoring_features(found.device_buckets, books, scalers, ["device"])
    in_time = Window.partitionBy(*of_device).orderBy("bucket_ts").rowsBetween(1 - W.SIZE, 0)
    history = history.select(*of_device, "bucket_ts", F.collect_list(W.feature_row()).over(in_time).alias("x"))
    cuts = FT.scoring_features(found.cut_buckets(), books, scalers, ["device", "episode", "prev_complete"])
    before = history.select(*of_device, F.col("bucket_ts").alias("prev_complete"), "x")
    # The newest rows before the cut, and the cut bucket itself.
    kept = F.slice("x", F.greatest(F.size("x") - (W.SIZE - 2), F.lit(1)), F.lit(W.SIZE - 1))
    cuts = cuts.withColumn("row", F.array(W.feature_row())).join(before, [*of_device, "prev_complete"])
    cuts = cuts.select(*EPISODE, "bucket_ts", F.concat(kept, "row").alias("x"))
    shared = history.select(*of_device, F.lit(0).cast("long").alias("episode"), "bucket_ts", "x")
    windows = shared.unionByName(cuts).where(F.size("x") == F.lit(W.SIZE))
    path = scratch_path(books.sparkSession, "scored-windows")
    scored = score_stored(windows, weights, [*EPISODE, "bucket_ts"], W.SIZE)
    scored.write.parquet(path)
    scored = books.sparkSession.read.schema(scored.schema).parquet(path)

    y = F.least(F.col("rul_s"), F.lit(int(MAX_RUL_S))).cast("long")
    next_y = F.lead("y").over(Window.partitionBy("device", "episode").orderBy("bucket_ts"))
    labelled = found.labelled().select("device", "episode", "bucket_ts", y.alias("y")).withColumn("next_y", next_y)
    own = scored.where("episode > 0").withColumnRenamed("rul_s", "own")
    looked_up = labelled.join(scored.where("episode = 0").drop("episode"), ["device", "bucket_ts"])
    # A cut bucket can be complete for its episode alone, so its own prediction may have no shared one beside it.
    both = looked_up.join(own, [*EPISODE, "bucket_ts"], "left_anti").withColumnRenamed("rul_s", "p")
    alone = labelled.join(own, ["device", "episode", "bucket_ts"]).withColumnRenamed("own", "p")
    return both.unionByName(alone).select(*EPISODE, "bucket_ts", "y", "next_y", "p")


def stored_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Error and loss of each stored model on the failures on record, per evaluation band."""
    bundles = tables.read_table(spark, root, "model_weights").select(*BUNDLE).distinct()
    every = bundles.select("*", F.explode(F.array(*[F.lit(b) for b in M.BANDS])).alias("band"))
    summary = M.band_metrics(scored_history(spark, root), BUNDLE)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    return every.join(summary, [*BUNDLE, "band"], "left").select(*BUNDLE, "band", n, "rmse", "loss")


def fault_warnings(spark: SparkSession, root: str) -> DataFrame:
    """How long before each fault a stored model began to warn without a break, and how often it warned too early.

    A window warns when less than an hour is predicted. The unbroken warning
    starts at the window after the last one that did not warn.
    """
    hour = F.lit(C.BAND_EDGES_S[0])
    warns = F.col("p") < hour
    silent = F.max(F.when(~warns, F.col("bucket_ts")))
    after_silence = F.max_by("next_y", F.when(~warns, F.col("bucket_ts")))
    return scored_history(spark, root).groupBy(*EPISODE).agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count(F.when(warns & (F.col("y") >= hour), 1)).alias("n_early"),
        F.when(silent.isNull(), F.max("y")).otherwise(after_silence).alias("warned_s"),
    )


def range_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Whether the ranges of stored models hold the true remaining life as often as they promise, on the failures on record."""
    stored = tables.read_table(spark, root, "model_weights").select(*BUNDLE).distinct()
    ranges = tables.read_table(spark, root, "model_ranges").join(stored, BUNDLE, "left_semi")
    return I.range_coverage(scored_history(spark, root), ranges)


def model_input_drift(spark: SparkSession, root: str) -> DataFrame:
    """Since when, and how often, stored models are fed readings outside the range they were trained on."""
    ensure_utc(spark)
    books, scalers = (tables.read_table(spark, root, name) for name in ("model_codebooks", "model_scalers"))
    known = events(spark, root).join(books.select("device").distinct(), "device", "left_semi")
    return Q.input_drift(B.device_bucket_means(known), books, scalers)
