"""Bucket means of many periods of the same devices, without copying the readings for each period.

Periods that start mid-history have their own anchors, so each is bucketed on its own. A device's readings are shuffled
once, in chunks of time; every period that meets a chunk takes its part of the rows there, and only its buckets leave
the task. The steps are those of :mod:`fleetlife.operators.anchors`.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlife.functions import columns as C
from fleetlife.operators import anchors as A
from fleetlife.operators import buckets as B
from fleetlife.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK = ["device", "_chunk"]


def _each_period(keys: list[str], then: Callable[[pa.Table], pa.Table], schema: pa.Schema):
    """Call ``then`` with the rows of a chunk that lie in a period, for one period after the other."""

    def run(rows: pa.Table, periods: pa.Table) -> pa.Table:
        rows = rows.sort_by("_us")
        us, out = rows["_us"].to_numpy(), [schema.empty_table()]
        for period in periods.to_pylist():
            first, end = np.searchsorted(us, [period["_start"], period["_end"]])
            if end > first:
                part = rows.slice(first, end - first).select(["_us", "_probe", "source", "value"])
                for name in [*keys, *(x for x in ("_chunk", "_limit", "_prev") if x in period)]:
                    part = part.append_column(name, pa.repeat(pa.scalar(period[name], periods.schema.field(name).type), len(part)))
                out.append(then(part).select(schema.names).cast(schema))
        return pa.concat_tables(out)

    return run


def _sums_fn(keys: list[str], width: int):
    assign = A._assign_fn(width, False)

    def sums(rows: pa.Table) -> pa.Table:
        found = assign(rows).group_by([*keys, "_bucket", "source"]).aggregate([("_us", "count"), ("value", "count"), ("value", "sum")])
        return found.rename_columns({"_us_count": "_rows", "value_count": "_vals", "value_sum": "_sum"})

    return sums


def period_bucket_means(events: DataFrame, periods: DataFrame, keys: list[str], width_s: float = 60, chunk_s: int = A.CHUNK_S) -> DataFrame:
    """``keys, bucket_ts`` and the channel means of each period's buckets, those without a mean included.

    ``periods`` has ``keys`` (with ``device``), ``start_ts`` and ``end_ts``, which is not part of the period.
    """
    width = int(round(width_s * C.MICROS))
    spark = events.sparkSession
    checkpoint_root(spark)
    wanted = B.readings(events.join(periods.select("device").distinct(), "device", "left_semi"), ["device"])
    rows = wanted.select("device", F.unix_micros("ts").alias("_us"), F.lit(False).alias("_probe"), "source", "value").where("_us is not null")
    # Stored, as four steps read them and the events hold many more devices.
    rows = rows.checkpoint()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = A._in_chunks(rows, ["device"], int(chunk_s * C.MICROS)).repartition(parts, *CHUNK)
    bounds = rows.groupBy(*CHUNK).agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
    own = periods.select(*keys, F.unix_micros("start_ts").alias("_start"), F.unix_micros("end_ts").alias("_end"))
    met = bounds.join(own, "device").where("_last >= _start and _first < _end").drop("_first", "_last").checkpoint()
    met = met.toDF(*met.columns)  # columns of its own, so that both sides of a cogroup can be told apart

    fields = [f for f in met.schema.fields if f.name in keys]
    longs = lambda *names: [T.StructField(name, T.LongType()) for name in names]
    def on_chunks(spans: DataFrame, then, more: list) -> DataFrame:
        schema = T.StructType(fields + more)
        run = _each_period(keys, then, to_arrow_schema(schema))
        return rows.groupBy(*CHUNK).cogroup(spans.groupBy(*CHUNK)).applyInArrow(run, schema)

    exits = on_chunks(met, A._summary_fn(keys, width), longs("_chunk", "_upper", "_exit"))
    states = exits.groupBy(*keys).applyInPandas(A._resolve_fn(keys, width), T.StructType(fields + longs("_chunk", "_limit", "_prev")))
    source = [T.StructField("source", T.ByteType())]
    sums = on_chunks(
        met.join(states, [*keys, "_chunk"]),
        _sums_fn(keys, width),
        longs("_bucket") + source + longs("_rows", "_vals") + [T.StructField("_sum", T.DoubleType())],
    )
    aggs = []
    for number, channel in enumerate(C.CHANNEL_COLUMNS):
        hit = F.col("source") == F.lit(number)
        aggs += [F.coalesce(F.sum(F.when(hit, F.col(x))), F.lit(0)).alias(n) for x, n in zip(("_rows", "_vals"), B._stat_names(channel))]
        aggs.append(F.sum(F.when(hit, F.col("_sum"))).alias(B._stat_names(channel)[2]))
    stats = sums.groupBy(*keys, F.timestamp_micros("_bucket").alias("bucket_ts")).agg(*aggs)
    return B.means_of(stats, [*keys, "bucket_ts"])
