"""Jobs over the point table: events, episodes, buckets and labels.

Each job takes a session and the folder holding the tables, and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions import columns as C
from fleetlife.operators import buckets as B
from fleetlife.operators import consistency
from fleetlife.operators import events as E
from fleetlife.operators import quality as Q
from fleetlife.operators.features import MIN_ROWS
from fleetlife.session import ensure_utc
from fleetlife.sources import tables

# The analysis period of the range-read example: four days in the middle of the export.
SCAN_START = "2026-02-05T00:00:00Z"
SCAN_STOP = "2026-02-09T00:00:00Z"


def events(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return E.classified_events(tables.telemetry_points(spark, root))


def classified_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed fault and measurement events of every point."""
    return events(spark, root)


def split_meas_fault(spark: SparkSession, root: str) -> DataFrame:
    """Typed events with separate measurement and fault value columns."""
    return E.split_meas_fault(events(spark, root))


def number_runs(spark: SparkSession, root: str) -> DataFrame:
    """Typed events numbered by disjoint fault-closed run."""
    return E.number_runs(events(spark, root))


def device_timelines(spark: SparkSession, root: str) -> DataFrame:
    """Each trolley's whole event history as one list, newest first."""
    return E.device_timelines(events(spark, root))


def fault_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative run-to-failure episodes, row by row."""
    return B.fault_episodes(events(spark, root))


def scoring_view(spark: SparkSession, root: str) -> DataFrame:
    """Episode rows plus the whole history of trolleys without a counted fault."""
    return B.scoring_view(events(spark, root))


def anchored_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Data-anchored one-minute buckets of every episode."""
    return B.anchored_buckets(events(spark, root))


def device_bucket_means(spark: SparkSession, root: str) -> DataFrame:
    """Per-trolley one-minute buckets of all readings, with channel means, for scoring."""
    return B.device_bucket_means(events(spark, root))


def flag_empty_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Episode buckets flagged when no channel has a mean."""
    return B.flag_empty_buckets(events(spark, root))


def labelled_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Complete one-minute buckets of every episode with seconds to its last complete bucket."""
    return B.labelled_buckets(events(spark, root))


def episode_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per labelled episode: complete buckets, time range and largest remaining life."""
    return B.episode_stats(events(spark, root))


def keep_long_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows of episodes with more than 400 complete buckets."""
    return B.episode_buckets(events(spark, root)).longer_than(MIN_ROWS).labelled().select(*B.LABELLED_COLUMNS)


def disjoint_run_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Labelled buckets of non-overlapping fault-closed runs."""
    return B.disjoint_run_buckets(E.number_runs(events(spark, root)))


def episode_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per episode: rows, buckets, complete buckets and whether it is long enough to train on."""
    return B.episode_quality_report(events(spark, root))


def episode_bucket_shortcut_check(spark: SparkSession, root: str) -> DataFrame:
    """Per episode: do its buckets cut from the trolley's buckets equal those made from its own rows?"""
    return consistency.episode_bucket_check(events(spark, root))


def telemetry_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per trolley: a data-quality profile of its raw points."""
    ensure_utc(spark)
    return Q.telemetry_quality_report(tables.telemetry_points(spark, root))


def scan_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Raw points of one four-day analysis period, judged by event time."""
    ensure_utc(spark)
    return tables.scan_time_range(tables.telemetry_points(spark, root), SCAN_START, SCAN_STOP)


def filter_devices(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of the trolleys each train request names."""
    requests = tables.read_table(spark, root, "job_requests")
    return E.filter_devices(events(spark, root), requests)
