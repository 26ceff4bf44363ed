"""Repeatable train/test splits, subsamples and validation tails.

Random choices come from a seeded hash of each key, so the same seed gives
the same split whatever the row order or partitioning; ranks over all keys
use the distributed :func:`fleetlife.functions.ranking.global_prefix`.
"""

from __future__ import annotations

from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.functions import columns as C
from fleetlife.functions.ranking import global_prefix

SEED = 42
TEST_FRACTION = 0.33
VALIDATION_FRACTION = 0.2


def exact_floor(fraction: float, n: int) -> int:
    """``floor(fraction * n)`` with the fraction read as the decimal it is written as."""
    return floor(Fraction(str(fraction)) * n)


def episode_split(features: DataFrame, fraction: float = TEST_FRACTION, seed: int = SEED, keys: list[str] | None = None) -> DataFrame:
    """Exactly ``floor(fraction * n)`` whole episodes go to 'test', drawn without replacement; the rest 'train'."""
    keys = keys or ["device", "episode"]
    pairs = features.select(*keys).distinct()
    ranked = global_prefix(
        pairs, [C.seeded_rank_key(seed, *[F.col(k) for k in keys]).asc(), *[F.col(k).asc() for k in keys]], name="_draw"
    )
    n = ranked.count()
    n_test = exact_floor(fraction, n)
    return ranked.select(*keys, F.when(F.col("_draw") <= F.lit(n_test), "test").otherwise("train").alias("split"))


def sample_episodes(split: DataFrame, per_split: dict[str, int] | None = None, seed: int = SEED) -> DataFrame:
    """Keep a few random episodes per split (default 3 train, 2 test), repeatably for a seed.

    The per-split ``row_number() <= k`` is planned as a window group limit,
    so each split is cut to k rows before its shuffle.
    """
    per_split = per_split or {"train": 3, "test": 2}
    limit = F.lit(0)
    for name, k in per_split.items():
        limit = F.when(F.col("split") == F.lit(name), F.lit(k)).otherwise(limit)
    order = Window.partitionBy("split").orderBy(
        C.seeded_rank_key(seed, F.col("device"), F.col("episode")), "device", "episode"
    )
    return (
        split.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= F.lit(max(per_split.values())))
        .where(F.col("_rn") <= limit)
        .select("device", "episode", "split")
    )


def split_rows(features: DataFrame, fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Row-level split: a row is 'test' when the seeded hash of its key falls below ``fraction``."""
    u = C.seeded_unit(seed, F.col("device"), F.col("episode"), F.col("cycle"))
    return features.select(
        "device", "episode", "cycle", F.when(u < F.lit(fraction), "test").otherwise("train").alias("split")
    )


def validation_tail(train_windows: DataFrame, fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """The last ``fraction`` of the training windows, listed episode after episode, become 'validation'.

    Positions come from a distributed global rank over (device, episode,
    window_start); the first ``floor((1 - fraction) * n)`` are 'fit'.
    """
    keys = ["device", "episode", "window_start"]
    ranked = global_prefix(train_windows.select(*keys), [F.col(k).asc() for k in keys], name="_pos")
    n = ranked.count()
    n_fit = floor((Fraction(1) - Fraction(str(fraction))) * n)
    return ranked.select(*keys, F.when(F.col("_pos") <= F.lit(n_fit), "fit").otherwise("validation").alias("role"))


def fitted_windows(episodes: DataFrame, fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """The same tail from one row per training episode with its ``n_windows``: adds ``n_fit``, those that are fitted.

    The first ``n_fit`` windows of an episode are 'fit', the others 'validation'.
    """
    ranked = global_prefix(episodes, [F.col("device").asc(), F.col("episode").asc()], F.col("n_windows"), "_earlier")
    n = ranked.agg(F.sum("n_windows").alias("n")).first()["n"] or 0
    left = F.lit(floor((Fraction(1) - Fraction(str(fraction))) * n)) - F.col("_earlier")
    return ranked.withColumn("n_fit", F.least(F.greatest(left, F.lit(0)), "n_windows").cast("long")).drop("_earlier")


def device_groups(devices: DataFrame, groups: int, seed: int = SEED) -> DataFrame:
    """Deal distinct devices at random into ``fold`` 1 to ``groups``, whose sizes differ by one at most."""
    order = [C.seeded_rank_key(seed, F.col("device")).asc(), F.col("device").asc()]
    ranked = global_prefix(devices.select("device").distinct(), order, name="_draw")
    return ranked.select("device", (F.pmod(F.col("_draw") - F.lit(1), F.lit(groups)) + F.lit(1)).cast("long").alias("fold"))
