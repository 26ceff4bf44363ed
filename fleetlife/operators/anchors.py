"""Data-anchored time buckets, computed in parallel even for one hot key.

Rule: per key, in time order, the first row is an anchor and takes every
later row with ``ts <= anchor + width`` (inclusive); the first row beyond
that becomes the next anchor. Rows with equal ``ts`` share a bucket, so the
chain depends only on the distinct timestamps of a key. Each anchor depends
on the previous one, so neither ``window()`` nor ``session_window()`` fits.

A key's timeline is cut into time chunks (default one day) so that no call ever
holds a whole key, however hot. Shorter chunks cost more calls, so only those
with very many rows are cut further:

1. **summarise** each (key, chunk): its first anchor can only be one of the
   timestamps within ``width`` of the chunk start, or the first one after.
   For every such candidate the chain is followed to the chunk's last anchor
   with NumPy pointer doubling; candidates whose chains meet collapse into
   one threshold row. Typically a chunk yields one or two rows.
2. **resolve** each key over its chunk summaries, in chunk order, to the
   state entering each chunk (the previous anchor). This is the only
   sequential step and its input is a few rows per chunk, not per point.
3. **assign** each (key, chunk) its anchors given the entering state, and
   give every distinct timestamp its bucket.

Steps 1 and 3 group by (key, chunk) and reuse one hash partitioning. Rows can
carry their readings through it, so that nothing has to be joined back by time. Probe
rows (optional) do not shape the chain; they receive the last anchor at or
before their time, which turns an as-of lookup into part of the same pass.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlife.functions.columns import MICROS

# The per-group functions below travel to Python workers by value, so the
# workers need only NumPy, pandas and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Seconds of a key's timeline that one call handles.
CHUNK_S = 86_400
#: Rows above which a chunk is cut into shorter ones, of about this many rows each.
CHUNK_ROWS = 200_000

_NONE = np.iinfo(np.int64).min
_INF = np.iinfo(np.int64).max


def _chain_exit(t: np.ndarray, width: int) -> np.ndarray:
    """For every start index, the index of the last anchor its chain reaches."""
    n = len(t)
    nxt = np.searchsorted(t, t + width, side="right")
    f = np.where(nxt < n, nxt, np.arange(n))
    while True:
        g = f[f]
        if np.array_equal(g, f):
            return f
        f = g


def _anchors_from(t: np.ndarray, start: int, width: int) -> np.ndarray:
    """Indices of the anchors of the chain starting at ``start``."""
    out = []
    n = len(t)
    i = start
    while i < n:
        out.append(i)
        i = int(np.searchsorted(t, t[i] + width, side="right"))
    return np.asarray(out, dtype=np.int64)


def _anchoring_times(rows: pa.Table) -> np.ndarray:
    """The distinct times of a chunk's rows that are no probes."""
    return np.unique(rows["_us"].to_numpy()[~rows["_probe"].to_numpy()])


def _summary_fn(keys: list[str], width: int):
    def summarise(rows: pa.Table) -> pa.Table:
        start = rows["_chunk"][0].as_py()
        t = _anchoring_times(rows)
        # With only probe rows, the chunk passes the entering state through.
        upper, exits = np.array([_INF]), np.array([_NONE])
        if len(t):
            exit_idx = _chain_exit(t, width)
            j = int(np.searchsorted(t, start + width, side="right"))
            cand = np.arange(0, min(j + 1, len(t)))
            upper, exits = t[cand], t[exit_idx[cand]]
            if j >= len(t):
                # Every row lies within ``width`` of the chunk start: an entering
                # bucket can cover the whole chunk, which then adds no anchor.
                upper, exits = np.append(upper, _INF), np.append(exits, _NONE)
        keep = np.append(exits[1:] != exits[:-1], True)
        out = rows.select([*keys, "_chunk"]).take(np.zeros(keep.sum(), np.int64))
        return out.append_column("_upper", pa.array(upper[keep])).append_column("_exit", pa.array(exits[keep]))

    return summarise


def _resolve_fn(keys: list[str], width: int):
    def resolve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_chunk", "_upper"], kind="stable")
        chunks = pdf["_chunk"].to_numpy(dtype=np.int64)
        upper = pdf["_upper"].to_numpy(dtype=np.int64)
        exits = pdf["_exit"].to_numpy(dtype=np.int64)
        bounds = np.flatnonzero(np.append(True, chunks[1:] != chunks[:-1]))
        ends = np.append(bounds[1:], len(chunks))
        limit = _NONE  # rows with ts > limit open a new anchor
        prev = _NONE
        out_chunk = np.empty(len(bounds), dtype=np.int64)
        out_limit = np.empty(len(bounds), dtype=np.int64)
        out_prev = np.empty(len(bounds), dtype=np.int64)
        for n, (b, e) in enumerate(zip(bounds, ends)):
            out_chunk[n], out_limit[n], out_prev[n] = chunks[b], limit, prev
            g = min(b + int(np.searchsorted(upper[b:e], limit, side="right")), e - 1)
            ex = exits[g]
            if ex != _NONE:
                prev = ex
                limit = ex + width
        out = pd.DataFrame({"_chunk": out_chunk, "_limit": out_limit, "_prev": out_prev})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[[*keys, "_chunk", "_limit", "_prev"]]

    return resolve


def _assign_fn(width: int, distinct: bool):
    def assign(rows: pa.Table) -> pa.Table:
        limit, prev = rows["_limit"][0].as_py(), rows["_prev"][0].as_py()
        t, us = _anchoring_times(rows), rows["_us"].to_numpy()
        # In order of time, so that sums over a bucket do not depend on how rows were shuffled.
        order = np.unique(us * 2 + rows["_probe"].to_numpy(), return_index=True)[1] if distinct else np.argsort(us, kind="stable")
        rows = rows.take(order)
        start = int(np.searchsorted(t, limit, side="right")) if limit != _NONE else 0
        anchors = np.append(prev, t[_anchors_from(t, start, width)])
        bucket = anchors[np.searchsorted(anchors[1:], us[order], side="right")]
        return rows.drop_columns(["_chunk", "_limit", "_prev"]).append_column("_bucket", pa.array(bucket, mask=bucket == _NONE))

    return assign


def _in_chunks(rows: DataFrame, keys: list[str], chunk: int) -> DataFrame:
    """Add ``_chunk``, a time from which on the rows of a chunk lie, before those of the next one.

    Chunks of more than ``CHUNK_ROWS`` rows are cut evenly between their first and last row. There are few of them, at
    most one for each so many rows.
    """
    rows = rows.withColumn("_chunk", F.floor(F.col("_us") / F.lit(chunk)).cast("long") * F.lit(chunk))
    sizes = rows.groupBy(*keys, "_chunk").agg(F.count("_us").alias("_n"), F.min("_us").alias("_from"), F.max("_us").alias("_to"))
    length = F.ceil((F.col("_to") - F.col("_from") + 1) / F.ceil(F.col("_n") / F.lit(CHUNK_ROWS))).cast("long").alias("_length")
    full = sizes.where(F.col("_n") > F.lit(CHUNK_ROWS)).select(*keys, "_chunk", "_from", length)
    shorter = F.col("_us") - (F.col("_us") - F.col("_from")) % F.col("_length")
    cut = rows.join(F.broadcast(full), [*keys, "_chunk"], "left")
    return cut.withColumn("_chunk", F.coalesce(shorter, "_chunk")).drop("_from", "_length")


def assign_anchors(
    points: DataFrame,
    keys: list[str],
    ts: str = "ts",
    width_s: float = 60,
    chunk_s: int = CHUNK_S,
    probe: str | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Bucket anchor of every distinct (keys, ts[, probe]), or of every row with its columns ``carry``.

    Returns ``keys, ts, [probe,] [carry,] bucket_ts``. For ordinary rows ``bucket_ts``
    is the anchor of the bucket holding ``ts``; for probe rows (``probe``
    column true) it is the last anchor at or before ``ts``, null when there
    is none. Probe rows never become anchors.
    """
    width = int(round(width_s * MICROS))
    chunk = int(chunk_s * MICROS)
    probe_col = F.col(probe).cast("boolean") if probe else F.lit(False)
    us = F.unix_micros(F.col(ts))
    rows = points.select(*keys, us.alias("_us"), probe_col.alias("_probe"), *(carry or [])).where(F.col("_us").isNotNull())
    # With a number given, partitions are not merged again into ones that take much memory to sort.
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    narrow = _in_chunks(rows, keys, chunk).repartition(parts, *keys, "_chunk")
    key_fields = [f for f in narrow.schema.fields if f.name in keys]
    longs = lambda *names: T.StructType(key_fields + [T.StructField(name, T.LongType()) for name in names])
    summaries = narrow.groupBy(*keys, "_chunk").applyInArrow(_summary_fn(keys, width), longs("_chunk", "_upper", "_exit"))
    entries = summaries.groupBy(*keys).applyInPandas(_resolve_fn(keys, width), longs("_chunk", "_limit", "_prev"))
    nothing = {"_limit": int(_NONE), "_prev": int(_NONE)}
    with_entry = narrow.join(entries, [*keys, "_chunk"], "left").fillna(nothing)
    kept = with_entry.drop("_chunk", *nothing).schema.fields
    assigned = with_entry.groupBy(*keys, "_chunk").applyInArrow(
        _assign_fn(width, not carry), T.StructType([*kept, T.StructField("_bucket", T.LongType())])
    )
    cols = [*keys, F.timestamp_micros("_us").alias(ts)]
    if probe:
        cols.append(F.col("_probe").alias(probe))
    return assigned.select(*cols, *(carry or []), F.timestamp_micros("_bucket").alias("bucket_ts"))
