"""Reading the Parquet tables the jobs work on.

Every reader selects only the columns a job needs, so Catalyst prunes the
scan, and filters written after the read are pushed into it.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINT_COLUMNS = ["table_id", "_start", "_stop", "_time", "_value", "_field", "_measurement", "ns"]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def telemetry_points(spark: SparkSession, root: str) -> DataFrame:
    """Raw points of the time-series export, in the database schema."""
    return read_table(spark, root, "telemetry_points").select(*POINT_COLUMNS)


def scan_time_range(points: DataFrame, start: datetime | str, stop: datetime | str) -> DataFrame:
    """Points with ``start <= _time < stop``, judged by ``_time`` alone.

    Late rows filed under a later export day still count; the comparison is a
    plain range predicate that reaches the Parquet scan (row-group pruning on
    ``_time`` statistics).
    """
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(stop).cast("timestamp")
    return points.where((F.col("_time") >= lo) & (F.col("_time") < hi))
