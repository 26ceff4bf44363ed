"""Sliding windows over episodes, for training and for scoring.

A window is ``size`` consecutive cycles of one episode. Feature rows are shuffled
in blocks, and windows are cut from a block where it lies, so no task holds a whole
episode and no finished window is shuffled. Training and scoring read the blocks
themselves and cut the windows in the workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.functions import columns as C

SIZE = 30
#: Windows that start in one block of rows.
BLOCK_WINDOWS = 240
WINDOW_KEY = ["device", "episode", "window_start"]


def feature_row():
    return F.array(*[F.col(c).cast("double") for c in C.FEATURES])


def sliding_windows(features: DataFrame, size: int = SIZE, step: int = 1, carry: list[str] | None = None) -> DataFrame:
    """Full windows of ``size`` consecutive cycles starting at cycles 1, 1 + step, ...

    Returns ``device, episode``, the columns ``carry`` (constant in an episode), ``window_start, x, labels, y``: ``x`` is
    the size-by-5 feature matrix in cycle order, ``labels`` the labels in the same order and ``y`` the last label. Windows
    never cross episodes and an episode of m rows gives ``(m - size) // step + 1`` windows when ``m >= size``.
    """
    keys = ["device", "episode", *(carry or [])]
    first = (F.col("_block") * F.lit(BLOCK_WINDOWS)).alias("_first")
    blocks = row_blocks(features, carry or [], size, BLOCK_WINDOWS).select(
        *keys, first, F.col("_rows.row").alias("_x"), F.col("_rows.label").alias("_labels")
    )
    at = F.explode(F.sequence(F.lit(1), F.size("_x") - F.lit(size - 1))).alias("_at")
    starts = blocks.select("*", at).where((F.col("_first") + F.col("_at") - F.lit(1)) % F.lit(step) == F.lit(0))
    return starts.select(
        *keys,
        (F.col("_first") + F.col("_at")).cast("long").alias("window_start"),
        F.slice("_x", F.col("_at"), F.lit(size)).alias("x"),
        F.slice("_labels", F.col("_at"), F.lit(size)).alias("labels"),
        F.element_at("_labels", F.col("_at") + F.lit(size - 1)).alias("y"),
    )


def window_targets(features: DataFrame, size: int = SIZE) -> DataFrame:
    """Key and target ``y`` of every full window at stride 1, without its matrix.

    Cycles count an episode's rows from 1, so each row from the ``size``-th on ends one window, and its label is the
    window's target.
    """
    ends = features.where(F.col("cycle") >= F.lit(size))
    start = (F.col("cycle") - F.lit(size - 1)).cast("long").alias("window_start")
    return ends.select("device", "episode", start, F.col("label").cast("double").alias("y"))


def row_blocks(features: DataFrame, carry: list[str], size: int, block: int) -> DataFrame:
    """``device, episode, carry, _block, _rows``: the rows of ``block`` windows each, in cycle order.

    A block repeats only the ``size - 1`` rows that reach into the next one. Blocks are dealt to partitions by their own
    key, so a device with a long history is spread over many.
    """
    key = ["device", "episode", "_block"]
    number = lambda cycle: F.floor(cycle / F.lit(block)).cast("long")
    first, last = number(F.greatest(F.col("cycle") - F.lit(size), F.lit(0))), number(F.col("cycle") - F.lit(1))
    parts = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct("cycle", feature_row().alias("row"), F.col("label").cast("double").alias("label"))
    rows = features.select("device", "episode", *carry, row.alias("_row"), F.explode(F.sequence(first, last)).alias("_block"))
    blocks = rows.repartition(parts, *key).groupBy(*key, *carry).agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
    return blocks.where(F.size("_rows") >= F.lit(size))


def window_blocks(features: DataFrame, carry: list[str], size: int = SIZE, block: int = BLOCK_WINDOWS) -> DataFrame:
    """Rows of each episode in overlapping blocks, from which workers cut the windows themselves.

    Neighbouring windows share all rows but one, so a table of windows holds every row ``size`` times, and one of blocks
    little more than once.

    Returns ``device, episode``, the columns ``carry`` (constant in an episode), ``first_start`` (the cycle at which the
    first window starts), ``n_windows``, ``rows`` (all feature rows end to end) and ``labels``.
    """
    return row_blocks(features, carry, size, block).select(
        "device",
        "episode",
        *carry,
        (F.col("_block") * F.lit(block) + F.lit(1)).alias("first_start"),
        (F.size("_rows") - F.lit(size - 1)).cast("long").alias("n_windows"),
        F.flatten(F.col("_rows.row")).alias("rows"),
        F.col("_rows.label").alias("labels"),
    )


def decimate_windows(windows: DataFrame, every: int) -> DataFrame:
    """Keep the rows at offsets 0, k, 2k, ... of each window: ``ceil(size / k)`` rows.

    ``y`` becomes the label of the last kept row.
    """

    def keep(arr):
        return F.filter(arr, lambda _, i: (i % F.lit(every)) == F.lit(0))

    return windows.select(
        *WINDOW_KEY,
        keep(F.col("x")).alias("x"),
        F.element_at(keep(F.col("labels")), -1).alias("y"),
    )


def count_windows(features: DataFrame, size: int = SIZE, coarse_step: int = 3) -> DataFrame:
    """Rows per episode and the number of full windows at step 1 and at ``coarse_step``."""
    m = F.col("n_rows")
    return (
        features.groupBy("device", "episode")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "device",
            "episode",
            "n_rows",
            F.greatest(m - F.lit(size - 1), F.lit(0)).cast("long").alias("n_windows"),
            F.when(m >= F.lit(size), F.floor((m - F.lit(size)) / F.lit(coarse_step)) + F.lit(1))
            .otherwise(F.lit(0))
            .cast("long")
            .alias(f"n_windows_step{coarse_step}"),
        )
    )


def latest_rows(scaled: DataFrame, keys: list[str], size: int = SIZE) -> DataFrame:
    """The ``size`` newest rows per key, numbered ``pos`` 1..size from oldest; keys with fewer rows give none.

    ``row_number() <= size`` is planned as a window group limit, so each key
    is cut to ``size`` rows before and after its shuffle.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col("bucket_ts").desc())
    top = scaled.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= F.lit(size))
    full = top.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where(F.col("_n") == F.lit(size))
    return full.withColumn("pos", (F.lit(size + 1) - F.col("_rn")).cast("long")).drop("_rn", "_n")


def latest_matrix(latest: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: its latest rows as a matrix in ``pos`` order, with first and last bucket times."""
    rows = F.struct(F.col("pos"), feature_row().alias("r"), F.col("bucket_ts"))
    return latest.groupBy(*keys).agg(F.sort_array(F.collect_list(rows)).alias("_rows")).select(
        *keys,
        F.col("_rows")[0]["bucket_ts"].alias("first_ts"),
        F.element_at("_rows", -1)["bucket_ts"].alias("last_ts"),
        F.transform("_rows", lambda s: s["r"]).alias("x"),
    )


def attach_window_features(keys: DataFrame, features: DataFrame, size: int = SIZE) -> DataFrame:
    """Join stored window keys back to feature rows: one row per key and step ``pos`` 1..size.

    Keys whose cycles are missing from the features give fewer rows.
    """
    # Joined in blocks of ``size`` cycles, of which a window meets two at most, so no row is shuffled once per window.
    block = lambda cycle: F.floor((cycle - F.lit(1)) / F.lit(size)).cast("long")
    end = F.col("window_start") + F.lit(size - 1)
    met = keys.select(*WINDOW_KEY, "split", F.explode(F.sequence(block(F.col("window_start")), block(end))).alias("_block"))
    rows = features.select("device", "episode", block(F.col("cycle")).alias("_block"), F.struct("cycle", "label", *C.FEATURES).alias("_row"))
    blocks = rows.groupBy("device", "episode", "_block").agg(F.collect_list("_row").alias("_rows"))
    steps = met.join(blocks, ["device", "episode", "_block"]).select(*WINDOW_KEY, "split", F.explode("_rows").alias("_row"))
    return steps.where(F.col("_row.cycle").between(F.col("window_start"), end)).select(
        *WINDOW_KEY,
        (F.col("_row.cycle") - F.col("window_start") + F.lit(1)).cast("long").alias("pos"),
        "split",
        *[F.col(f"_row.{c}").alias(c) for c in ("cycle", "label", *C.FEATURES)],
    )


def window_band_counts(windows: DataFrame, max_rul_s: float = 65000) -> DataFrame:
    """Windows and distinct episodes per serving horizon of the window's target in seconds."""
    y_s = F.col("y") * F.lit(float(max_rul_s))
    mid, long = C.BAND_EDGES_S
    band = F.when(y_s < F.lit(mid), "last").when(y_s < F.lit(long), "mid").otherwise("longer")
    return (
        windows.withColumn("band", band)
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("n_windows"),
            F.count_distinct("device", "episode").alias("n_episodes"),
        )
    )
