"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name fragments that mark a point as a fault or a measurement.
FAULT_MARK = "EV_FAULT"
FAULT_PREFIX = "EV_FAULT_"
MEASUREMENT_MARK = "MEASUREMENT"
MEASUREMENT_SUFFIX = "_MEASUREMENT"

# The four sensor channels averaged per bucket: output column -> signal name.
CHANNELS = {
    "temperature": "TEMPERATURE",
    "humidity": "HUMIDITY",
    "battery": "BATTERY_PERCENTAGE",
    "battery_temperature": "BATTERY_TEMPERATURE",
}
CHANNEL_COLUMNS = list(CHANNELS)

# The five model features, in the order of a window row.
FEATURES = ["code_scaled", "temperature", "humidity", "battery", "battery_temperature"]

# Serving horizons (seconds) and their labels.
HORIZON_LONG = "more-than-3-hours"
HORIZON_MID = "between-3-hours-and-1-hour"
HORIZON_LAST = "less-than-1-hour"
BAND_EDGES_S = (3600, 10800)

# Confidence levels of the ranges and their names.
LEVEL_NAMES = {0.1: "ninety", 0.05: "ninetyfive", 0.01: "ninetynine"}

MICROS = 1_000_000


def device_id(ns: Column) -> Column:
    """The trolley id: ``ns`` up to its first dot, or all of it when there is no dot."""
    return F.substring_index(ns, ".", 1)


def is_relevant(measurement: Column) -> Column:
    """Fault and measurement names; everything else (status, door, GPS, radio) is dropped."""
    return measurement.contains(F.lit(FAULT_MARK)) | measurement.contains(F.lit(MEASUREMENT_MARK))


def event_kind(measurement: Column) -> Column:
    """'fault' for names containing ``EV_FAULT_``, else 'meas' (a bare ``EV_FAULT`` is a measurement)."""
    return F.when(measurement.contains(F.lit(FAULT_PREFIX)), F.lit("fault")).otherwise(F.lit("meas"))


def event_signal(measurement: Column) -> Column:
    """The name with every ``EV_FAULT_`` (faults) or ``_MEASUREMENT`` (others) removed; no trimming."""
    return F.when(
        measurement.contains(F.lit(FAULT_PREFIX)), F.replace(measurement, F.lit(FAULT_PREFIX), F.lit(""))
    ).otherwise(F.replace(measurement, F.lit(MEASUREMENT_SUFFIX), F.lit("")))


def nan_to_null(value: Column) -> Column:
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def is_counted_fault(kind: Column, value: Column) -> Column:
    """A fault closes a run unless its value is 0; a null value counts."""
    return (kind == F.lit("fault")) & (value.isNull() | (value != F.lit(0.0)))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``: subtract in microseconds, then floor."""
    return F.floor((micros(later) - micros(earlier)) / F.lit(MICROS)).cast("long")


def normalise_rul(rul_s: Column, max_rul_s: float) -> Column:
    """``min(rul, max) / max``; nulls stay null."""
    return F.least(rul_s.cast("double"), F.lit(float(max_rul_s))) / F.lit(float(max_rul_s))


def minmax(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``, or 0 when the range is empty; a null x stays null."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def horizon_band(rul_s: Column) -> Column:
    """Serving horizon of a remaining life in seconds."""
    mid, long = BAND_EDGES_S
    return (
        F.when(rul_s >= F.lit(long), F.lit(HORIZON_LONG))
        .when(rul_s >= F.lit(mid), F.lit(HORIZON_MID))
        .when(rul_s.isNotNull(), F.lit(HORIZON_LAST))
    )


def seeded_unit(seed: int, *keys: Column) -> Column:
    """A repeatable number in [0, 1) from a seed and key columns.

    The first 15 hex digits of ``md5(seed:key...)`` as an integer, scaled.
    It depends only on the key, never on row order or partitioning.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    digits = F.substring(F.md5(text), 1, 15)
    return F.conv(digits, 16, 10).cast("double") / F.lit(float(16**15))


def seeded_rank_key(seed: int, *keys: Column) -> Column:
    """A repeatable 60-bit integer from a seed and key columns, for ordering draws."""
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def normal_pdf(x: Column, mean: Column, sd: Column) -> Column:
    z = (x - mean) / sd
    return F.exp(-0.5 * z * z) / (sd * F.lit(math.sqrt(2.0 * math.pi)))


def erfc(z: Column) -> Column:
    """Complementary error function.

    Spark has no ``erf``; this is the Chebyshev-fitted ``erfc`` of Numerical
    Recipes, with absolute error below 1.2e-7 and good relative accuracy in
    the tails.
    """
    a = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * a)
    poly = F.lit(0.17087277)
    for c in (-0.82215223, 1.48851587, -1.13520398, 0.27886807, -0.18628806, 0.09678418, 0.37409196, 1.00002368, -1.26551223):
        poly = F.lit(c) + t * poly
    tail = t * F.exp(-a * a + poly)
    return F.when(z >= 0, tail).otherwise(F.lit(2.0) - tail)


def normal_cdf(x: Column, mean: Column, sd: Column) -> Column:
    """Normal distribution function with the given mean and deviation."""
    z = (x - mean) / (sd * F.lit(math.sqrt(2.0)))
    return F.lit(0.5) * erfc(-z)


def normal_sf(x: Column, mean: Column, sd: Column) -> Column:
    """Normal survival function, ``1 - cdf``, computed without cancellation."""
    z = (x - mean) / (sd * F.lit(math.sqrt(2.0)))
    return F.lit(0.5) * erfc(z)


def normal_quantile(p: float) -> float:
    """Standard normal quantile (Acklam's rational approximation, refined by one Halley step)."""
    if not 0.0 < p < 1.0:
        raise ValueError("p must lie in (0, 1)")
    a = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00)
    b = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01, -1.328068155288572e01)
    c = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00)
    d = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)
    lo = 0.02425
    if p < lo:
        q = math.sqrt(-2 * math.log(p))
        x = (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    elif p > 1 - lo:
        q = math.sqrt(-2 * math.log(1 - p))
        x = -(((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / ((((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    else:
        q = p - 0.5
        r = q * q
        x = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    e = 0.5 * math.erfc(-x / math.sqrt(2)) - p
    u = e * math.sqrt(2 * math.pi) * math.exp(x * x / 2)
    return x - u / (1 + x * u / 2)
