"""Bucket statistics, run-to-failure episodes and remaining-life labels.

Episodes are cumulative: each counted fault of a device takes every earlier
measurement of that device. Bucketing each episode separately would redo the
device's whole history once per fault. Because an episode's rows are a time
prefix of its device's measurements plus the fault, its anchors are a prefix
of the device's anchor chain, and only the bucket the fault cuts differs.
So measurements are bucketed once per device; each fault finds its last
anchor in the same pass (as a probe), and only that one bucket is recomputed
from the rows at or before the fault.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.functions import columns as C
from fleetlife.operators.anchors import CHUNK_S, assign_anchors
from fleetlife.operators.events import split_meas_fault
from fleetlife.session import scratch_path

EPISODE = ["device", "episode"]
LABELLED_COLUMNS = ["device", "episode", "bucket_ts", *C.CHANNEL_COLUMNS, "rul_s"]


# ---------------------------------------------------------------- statistics


def _stat_names(channel: str) -> tuple[str, str, str]:
    return f"_{channel}_rows", f"_{channel}_vals", f"_{channel}_sum"


def readings(events: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, ts, source, value``: what bucket statistics need of each event.

    ``source`` is the number of the channel, -1 for a fault and null for other signals. Only measurement rows with
    exactly the channel's signal enter a channel.
    """
    source = F.when(F.col("kind") == F.lit("fault"), F.lit(-1))
    for number, signal in enumerate(C.CHANNELS.values()):
        source = source.when((F.col("kind") == F.lit("meas")) & (F.col("signal") == F.lit(signal)), F.lit(number))
    return events.select(*keys, "ts", source.cast("byte").alias("source"), "value").dropna(subset=keys)


def bucket_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: row and fault counts, and per channel its readings, non-null readings and sum.

    Groups are buckets or larger. Groups by single times would hardly be fewer than the rows, and each task would hold
    one for nearly every row that it reads.
    """
    aggs = [F.count(F.lit(1)).alias("_n_rows"), F.count(F.when(F.col("source") == F.lit(-1), 1)).alias("_n_faults")]
    for number, channel in enumerate(C.CHANNEL_COLUMNS):
        rows_name, vals, total = _stat_names(channel)
        hit = F.col("source") == F.lit(number)
        aggs += [
            F.count(F.when(hit, F.lit(1))).alias(rows_name),
            F.count(F.when(hit, F.col("value"))).alias(vals),
            F.sum(F.when(hit, F.col("value"))).alias(total),
        ]
    return rows.groupBy(*keys).agg(*aggs)


def channel_mean(channel: str) -> Column:
    """Mean of a channel: null when the bucket has no reading or any reading is null."""
    rows, vals, total = _stat_names(channel)
    ok = (F.col(rows) > 0) & (F.col(rows) == F.col(vals))
    return F.when(ok, F.col(total) / F.col(vals)).alias(channel)


def means_of(stats: DataFrame, keys: list[str], extra: list[Column] | None = None) -> DataFrame:
    return stats.select(*keys, *(extra or []), *[channel_mean(c) for c in C.CHANNEL_COLUMNS])


def is_complete() -> Column:
    cond = F.lit(True)
    for c in C.CHANNEL_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


# ------------------------------------------------------------- device level


def bucket_means(events: DataFrame, keys: list[str], width_s: float = 60, chunk_s: int = CHUNK_S) -> DataFrame:
    """Anchored buckets of ``events`` per group of ``keys``, with the four channel means.

    Returns ``keys, bucket_ts, n_rows, n_faults`` and the four means, one row
    per bucket, incomplete buckets included.
    """
    rows = assign_anchors(readings(events, keys), keys, width_s=width_s, chunk_s=chunk_s, carry=["source", "value"])
    return means_of(
        bucket_stats(rows, [*keys, "bucket_ts"]),
        [*keys, "bucket_ts"],
        [F.col("_n_rows").alias("n_rows"), F.col("_n_faults").alias("n_faults")],
    )


def device_bucket_means(events: DataFrame, width_s: float = 60, chunk_s: int = CHUNK_S) -> DataFrame:
    """Each device's measurements bucketed once, without episodes, with channel means.

    This is the scoring view of a device's recent state; incomplete buckets stay.
    """
    meas = events.where(F.col("kind") == F.lit("meas"))
    return bucket_means(meas, ["device"], width_s, chunk_s).select("device", "bucket_ts", *C.CHANNEL_COLUMNS)


# ----------------------------------------------------------------- episodes


def counted_faults(events: DataFrame) -> DataFrame:
    """Faults that open an episode, numbered per device by (ts, signal, value), nulls last.

    Identical repeated faults each open their own episode. The window runs
    over fault rows only, which are a small fraction of the points.
    """
    order = Window.partitionBy("device").orderBy(
        F.col("ts").asc(), F.col("signal").asc(), F.col("value").asc_nulls_last()
    )
    return (
        events.where(C.is_counted_fault(F.col("kind"), F.col("value")))
        .select("device", "ts", "signal", "value")
        .withColumn("episode", F.row_number().over(order).cast("long"))
    )


def fault_episodes(events: DataFrame) -> DataFrame:
    """Cumulative run-to-failure episodes, materialised row by row.

    Each counted fault gives its own row plus every measurement of its
    device at or before its time. This is an equi-join on device with a
    range condition; its output grows as faults times history, which is
    what the definition asks for. Bucketing and labelling do not use it
    (see :func:`episode_buckets`).
    """
    faults = counted_faults(events)
    meas = split_meas_fault(events.where(F.col("kind") == F.lit("meas")))
    f = faults.select("device", "episode", F.col("ts").alias("_fault_ts"))
    readings = (
        f.join(meas, "device")
        .where(F.col("ts") <= F.col("_fault_ts"))
        .select("device", "episode", "ts", "kind", "signal", "meas", "fault")
    )
    own = faults.select(
        "device",
        "episode",
        "ts",
        F.lit("fault").alias("kind"),
        "signal",
        F.lit(0.0).alias("meas"),
        F.col("value").alias("fault"),
    )
    return readings.unionByName(own)


def scoring_view(events: DataFrame) -> DataFrame:
    """Episode rows plus the whole history, as episode 1, of devices without a counted fault."""
    faulted = events.where(C.is_counted_fault(F.col("kind"), F.col("value"))).select("device").distinct()
    quiet = (
        split_meas_fault(events.join(faulted, "device", "left_anti"))
        .withColumn("episode", F.lit(1).cast("long"))
        .select("device", "episode", "ts", "kind", "signal", "meas", "fault")
    )
    return fault_episodes(events).unionByName(quiet)


class EpisodeBuckets:
    """The bucket tables of all episodes, derived from one per-device pass.

    Attributes:
        device_buckets: every device measurement bucket with means, and what
            lies before it: the first and the latest complete bucket, and the
            numbers of rows, buckets and complete buckets.
        episodes: one row per episode: its fault time ``fault_ts``, the last
            measurement anchor at or before the fault (``cut_ts``), whether
            the fault joins that bucket, the cut bucket's statistics and the
            episode's last complete bucket (``last_complete``).
    """

    def __init__(self, events: DataFrame, width_s: float = 60, chunk_s: int = CHUNK_S):
        self.width_us = int(round(width_s * C.MICROS))
        meas = events.where(F.col("kind") == F.lit("meas"))
        faults = counted_faults(events)
        points = readings(meas, ["device"]).withColumn("_probe", F.lit(False)).unionByName(
            faults.select("device", "ts", F.lit(True).alias("_probe")).dropna(subset="device"), allowMissingColumns=True
        )
        stored = assign_anchors(points, ["device"], width_s=width_s, chunk_s=chunk_s, probe="_probe", carry=["source", "value"])
        path = scratch_path(events.sparkSession, "bucketed-times")
        stored.write.parquet(path)
        stored = events.sparkSession.read.schema(stored.schema).parquet(path)
        placed = stored.where(~F.col("_probe")).drop("_probe")
        cuts = stored.where(F.col("_probe")).select("device", F.col("ts").alias("fault_ts"), F.col("bucket_ts").alias("cut_ts"))

        buckets = means_of(
            bucket_stats(placed, ["device", "bucket_ts"]),
            ["device", "bucket_ts"],
            [F.col("_n_rows").alias("n_rows")],
        ).withColumn("complete", is_complete())
        # Bucket-level window: one row per minute of a device's history at most.
        before = Window.partitionBy("device").orderBy("bucket_ts").rowsBetween(Window.unboundedPreceding, -1)
        complete_ts = F.when(F.col("complete"), F.col("bucket_ts"))
        totals = {
            "prev_complete": F.max(complete_ts),
            "first_complete": F.min(complete_ts),
            "rows_before": F.sum("n_rows"),
            "buckets_before": F.count("bucket_ts"),
            "complete_before": F.count(complete_ts),
        }
        self.device_buckets = buckets.select("*", *[total.over(before).alias(name) for name, total in totals.items()])

        eps = faults.select("device", "episode", F.col("ts").alias("fault_ts")).join(cuts.distinct(), ["device", "fault_ts"])
        cut_rows = (
            eps.join(placed.withColumnRenamed("bucket_ts", "cut_ts"), ["device", "cut_ts"])
            .where(F.col("ts") <= F.col("fault_ts"))
        )
        cut_stats = means_of(
            bucket_stats(cut_rows, ["device", "episode"]), ["device", "episode"], [F.col("_n_rows").alias("cut_rows")]
        ).withColumn("cut_complete", is_complete())
        for c in C.CHANNEL_COLUMNS:
            cut_stats = cut_stats.withColumnRenamed(c, f"cut_{c}")
        before_cut = self.device_buckets.select("device", F.col("bucket_ts").alias("cut_ts"), *totals)
        joins = F.col("cut_ts").isNotNull() & (
            C.micros(F.col("fault_ts")) <= C.micros(F.col("cut_ts")) + F.lit(self.width_us)
        )
        self.episodes = (
            eps.join(cut_stats, EPISODE, "left")
            .join(before_cut, ["device", "cut_ts"], "left")
            .withColumn("fault_joins", joins)
            .withColumn(
                "last_complete",
                F.when(F.coalesce(F.col("cut_complete"), F.lit(False)), F.col("cut_ts")).otherwise(F.col("prev_complete")),
            )
        )

    def summary(self) -> DataFrame:
        """One row per episode: its rows, buckets and complete buckets, the first and last complete one
        (null without any) and the seconds between them."""
        cut = F.col("cut_complete").cast("long")
        or_none = lambda c: F.coalesce(c, F.lit(0)).cast("long")
        first = F.coalesce("first_complete", F.when(F.col("cut_complete"), F.col("cut_ts")))
        # The fault is a row of the cut bucket, or a bucket of its own.
        alone = (~F.coalesce(F.col("fault_joins"), F.lit(False))).cast("long")
        return self.episodes.select(
            *EPISODE,
            (or_none(F.col("rows_before")) + or_none(F.col("cut_rows")) + 1).alias("n_rows"),
            (or_none(F.col("buckets_before")) + F.col("cut_ts").isNotNull().cast("long") + alone).alias("n_buckets"),
            (or_none(F.col("complete_before")) + or_none(cut)).alias("n_complete"),
            first.alias("first_ts"),
            F.col("last_complete").alias("last_ts"),
            C.seconds_between(F.col("last_complete"), first).alias("max_rul_s"),
        )

    def cut_buckets(self) -> DataFrame:
        """The buckets that faults cut, as their episodes see them, with the latest complete bucket before each."""
        means = [F.col(f"cut_{c}").alias(c) for c in C.CHANNEL_COLUMNS]
        return self.episodes.select(*EPISODE, F.col("cut_ts").alias("bucket_ts"), "prev_complete", *means)

    def longer_than(self, min_rows: int) -> EpisodeBuckets:
        """The same tables without the episodes of ``min_rows`` complete buckets or fewer."""
        found = copy(self)
        found.episodes = self.episodes.join(self.summary().where(F.col("n_complete") > min_rows), EPISODE, "left_semi")
        return found

    def _earlier(self, complete_only: bool) -> DataFrame:
        """Device buckets strictly before each episode's cut bucket (an equi-join on device plus a range)."""
        b = self.device_buckets.drop("first_complete", "rows_before", "buckets_before", "complete_before")
        if complete_only:
            b = b.where(F.col("complete"))
        e = self.episodes.select("device", "episode", "cut_ts", "last_complete")
        return e.join(b, "device").where(F.col("bucket_ts") < F.col("cut_ts"))

    def anchored(self) -> DataFrame:
        """Every bucket of every episode: ``device, episode, bucket_ts, n_rows, n_faults`` and means."""
        earlier = self._earlier(False).select(
            *EPISODE, "bucket_ts", "n_rows", F.lit(0).cast("long").alias("n_faults"), *C.CHANNEL_COLUMNS
        )
        e = self.episodes
        joins = F.col("fault_joins").cast("long")
        cut = e.where(F.col("cut_ts").isNotNull()).select(
            *EPISODE,
            F.col("cut_ts").alias("bucket_ts"),
            (F.col("cut_rows") + joins).alias("n_rows"),
            joins.alias("n_faults"),
            *[F.col(f"cut_{c}").alias(c) for c in C.CHANNEL_COLUMNS],
        )
        alone = e.where(~F.col("fault_joins")).select(
            *EPISODE,
            F.col("fault_ts").alias("bucket_ts"),
            F.lit(1).cast("long").alias("n_rows"),
            F.lit(1).cast("long").alias("n_faults"),
            *[F.lit(None).cast("double").alias(c) for c in C.CHANNEL_COLUMNS],
        )
        return earlier.unionByName(cut).unionByName(alone)

    def labelled(self) -> DataFrame:
        """Complete buckets of every episode with whole seconds to the episode's last complete bucket."""
        earlier = self._earlier(True).select(
            *EPISODE, "bucket_ts", *C.CHANNEL_COLUMNS, C.seconds_between(F.col("last_complete"), F.col("bucket_ts")).alias("rul_s")
        )
        cut = self.episodes.where(F.col("cut_complete")).select(
            *EPISODE,
            F.col("cut_ts").alias("bucket_ts"),
            *[F.col(f"cut_{c}").alias(c) for c in C.CHANNEL_COLUMNS],
            F.lit(0).cast("long").alias("rul_s"),
        )
        return earlier.unionByName(cut)


def episode_buckets(events: DataFrame, width_s: float = 60, chunk_s: int = CHUNK_S) -> EpisodeBuckets:
    return EpisodeBuckets(events, width_s, chunk_s)


def anchored_buckets(events: DataFrame, width_s: float = 60, chunk_s: int = CHUNK_S) -> DataFrame:
    """Data-anchored buckets of every episode with their row and fault counts."""
    return episode_buckets(events, width_s, chunk_s).anchored().select(*EPISODE, "bucket_ts", "n_rows", "n_faults")


def flag_empty_buckets(events: DataFrame, width_s: float = 60, chunk_s: int = CHUNK_S) -> DataFrame:
    """Every episode bucket with its channel means and ``is_empty`` (1.0 when no channel has a mean)."""
    empty = F.lit(True)
    for c in C.CHANNEL_COLUMNS:
        empty = empty & F.col(c).isNull()
    return (
        episode_buckets(events, width_s, chunk_s)
        .anchored()
        .select(*EPISODE, "bucket_ts", *C.CHANNEL_COLUMNS, F.when(empty, 1.0).otherwise(0.0).alias("is_empty"))
    )


def labelled_buckets(events: DataFrame, width_s: float = 60, chunk_s: int = CHUNK_S) -> DataFrame:
    """Complete one-minute buckets of every episode and the whole seconds left to its last complete bucket."""
    return episode_buckets(events, width_s, chunk_s).labelled().select(*LABELLED_COLUMNS)


# ------------------------------------------------------ per-episode summaries


def episode_stats(events: DataFrame, width_s: float = 60, chunk_s: int = CHUNK_S) -> DataFrame:
    """Per episode with a complete bucket: complete buckets, time range and largest remaining life."""
    found = episode_buckets(events, width_s, chunk_s).summary().where("n_complete > 0")
    return found.select(*EPISODE, F.col("n_complete").alias("n_rows"), "first_ts", "last_ts", "max_rul_s")


def keep_long_episodes(labelled: DataFrame, min_rows: int = 400) -> DataFrame:
    """Rows of episodes with strictly more than ``min_rows`` complete buckets.

    The per-episode count is a small aggregate joined back as a semi join,
    so the labelled rows are not reshuffled by a window.
    """
    long_eps = labelled.groupBy(*EPISODE).count().where(F.col("count") > F.lit(min_rows)).select(*EPISODE)
    return labelled.join(long_eps, EPISODE, "left_semi")


def episode_quality_report(events: DataFrame, width_s: float = 60, min_rows: int = 400, chunk_s: int = CHUNK_S) -> DataFrame:
    """Per episode: rows, buckets, complete buckets, whether it is long enough, and its largest remaining life."""
    found = episode_buckets(events, width_s, chunk_s).summary()
    kept = (F.col("n_complete") > F.lit(min_rows)).alias("kept")
    return found.select(*EPISODE, "n_rows", "n_buckets", "n_complete", kept, "max_rul_s")


# ------------------------------------------------------------ disjoint runs


def disjoint_run_buckets(runs: DataFrame, width_s: float = 60, chunk_s: int = CHUNK_S) -> DataFrame:
    """Label fault-closed runs instead of cumulative episodes.

    ``runs`` is the output of :func:`fleetlife.operators.events.number_runs`.
    The trailing open run of each device is left out. Each run's rows,
    fault included, are bucketed; complete buckets get the whole seconds to
    the run's last complete bucket.
    """
    closed = runs.groupBy("device").agg(
        F.count(F.when(C.is_counted_fault(F.col("kind"), F.col("value")), 1)).alias("_n_closed")
    )
    rows = runs.join(closed, "device").where(F.col("run") <= F.col("_n_closed")).drop("_n_closed")
    keys = ["device", "run"]
    buckets = bucket_means(rows, keys, width_s, chunk_s).where(is_complete())
    last = Window.partitionBy(*keys)
    return buckets.select(
        *keys,
        "bucket_ts",
        *C.CHANNEL_COLUMNS,
        C.seconds_between(F.max("bucket_ts").over(last), F.col("bucket_ts")).alias("rul_s"),
    )
