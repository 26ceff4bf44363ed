"""Typed events from raw telemetry points.

A raw point is one row of a time-series export: ``_time``, ``_value``,
``_measurement`` and ``ns``. Only fault (``EV_FAULT...``) and measurement
(``...MEASUREMENT...``) names are relevant; they become
``device, ts, kind, signal, value`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.functions import columns as C

EVENT_COLUMNS = ["device", "ts", "kind", "signal", "value"]


def classified_events(points: DataFrame, *extra: Column) -> DataFrame:
    """Keep fault and measurement points and type them; ``extra`` columns of the points are kept beside.

    The filter is a pair of substring tests on ``_measurement`` and reaches
    the Parquet scan as a pushed-down predicate; only four raw columns are read.
    Repeated points stay repeated and NaN readings become null.
    """
    m = F.col("_measurement")
    return points.where(C.is_relevant(m)).select(
        C.device_id(F.col("ns")).alias("device"),
        F.col("_time").alias("ts"),
        C.event_kind(m).alias("kind"),
        C.event_signal(m).alias("signal"),
        C.nan_to_null(F.col("_value")).alias("value"),
        *extra,
    )


def split_meas_fault(events: DataFrame) -> DataFrame:
    """Give each event a ``meas`` and a ``fault`` column; the other kind's column is 0.0."""
    is_fault = F.col("kind") == F.lit("fault")
    return events.select(
        "device",
        "ts",
        "kind",
        "signal",
        F.when(is_fault, F.lit(0.0)).otherwise(F.col("value")).alias("meas"),
        F.when(is_fault, F.col("value")).otherwise(F.lit(0.0)).alias("fault"),
    )


def event_order(desc: bool = False) -> list[Column]:
    """Total order of a device's events: time, measurements before faults, then signal and value (nulls last)."""
    kind_rank = F.when(F.col("kind") == F.lit("fault"), F.lit(1)).otherwise(F.lit(0))
    if desc:
        return [F.col("ts").desc(), kind_rank.desc(), F.col("signal").desc(), F.col("value").desc_nulls_last()]
    return [F.col("ts").asc(), kind_rank.asc(), F.col("signal").asc(), F.col("value").asc_nulls_last()]


def number_runs(events: DataFrame, chunk_s: int = 3600) -> DataFrame:
    """Number disjoint runs: ``run`` is 1 plus the counted faults strictly earlier in event order.

    A counted fault (value not 0, null included) closes the run it belongs
    to; readings at its instant sort before it and share its run.

    The running count is computed in two levels so that no device's whole
    history is ever one window partition: counts per time chunk are
    prefix-summed per device (one small row per chunk), and rows are ranked
    only inside their own (device, chunk).
    """
    chunk = F.floor(C.micros(F.col("ts")) / F.lit(chunk_s * C.MICROS)).cast("long")
    counted = C.is_counted_fault(F.col("kind"), F.col("value")).cast("long")
    ev = events.withColumn("_chunk", chunk).withColumn("_counted", counted)

    per_chunk = ev.groupBy("device", "_chunk").agg(F.sum("_counted").alias("_n"))
    before_chunk = per_chunk.select(
        "device",
        "_chunk",
        (
            F.coalesce(
                F.sum("_n").over(
                    Window.partitionBy("device").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("_base"),
    )
    inside = Window.partitionBy("device", "_chunk").orderBy(*event_order()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ev.withColumn("_within", F.coalesce(F.sum("_counted").over(inside), F.lit(0)))
    return ranked.join(before_chunk, ["device", "_chunk"]).select(
        *EVENT_COLUMNS, (F.lit(1) + F.col("_base") + F.col("_within")).cast("long").alias("run")
    )


def device_timelines(events: DataFrame) -> DataFrame:
    """One row per device with its whole event history, newest first.

    The list is ordered by (ts, kind, signal, value) descending with a null
    value after any number, which is ``sort_array`` descending on the struct.
    The history of one device is a single row by definition, so its size is
    that of the device's history.
    """
    ev = F.struct("ts", "kind", "signal", "value")
    return events.groupBy("device").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("kind") == F.lit("fault"), F.lit(1))).alias("n_faults"),
        F.sort_array(F.collect_list(ev), asc=False).alias("events"),
    )


def request_device_pairs(requests: DataFrame, routes: tuple[str, ...], trim: bool = False) -> DataFrame:
    """One row per request and distinct listed trolley id.

    With ``trim`` the ids lose leading and trailing spaces first; case is kept.
    """
    dev = F.trim(F.col("_d")) if trim else F.col("_d")
    return (
        requests.where(F.col("route").isin(*routes))
        .select("request_id", F.explode("trolley_ids").alias("_d"))
        .select("request_id", dev.alias("device"))
        .distinct()
    )


def filter_devices(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Typed events of the trolleys each train request names, matched exactly.

    The requested ids form a tiny (request, device) table; the join on device
    lets AQE broadcast it when it is small at run time. An id listed twice is
    deduplicated first, so it does not double rows.
    """
    pairs = request_device_pairs(requests, ("train", "train_service"))
    return pairs.join(events, "device").select("request_id", *EVENT_COLUMNS)
