"""Global ranks and prefix sums without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. Here the
rows are range-partitioned and sorted by the order instead, the sorted table
is checkpointed (so partition numbers stay fixed if an executor is lost),
and each partition's offset comes from a per-partition aggregate with one
row per partition. That offset table is bounded by the partition count, so
broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.session import checkpoint_root


def global_prefix(df: DataFrame, order: list[Column], value: Column | None = None, name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, or, with
    ``value``, the exclusive prefix sum of ``value`` in that order.

    ``order`` must be a total order (ties broken by a key) for the result to
    be repeatable.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    v = (value if value is not None else F.lit(1)).cast("long")
    sorted_rows = (
        df.withColumn("_v", v)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    within = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    sorted_rows = sorted_rows.checkpoint(eager=True)
    per_part = sorted_rows.groupBy("_pid").agg(F.sum("_v").alias("_part_total"))
    offsets = per_part.select(
        "_pid",
        F.coalesce(
            F.sum("_part_total").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    if value is None:
        # Row ids are (partition << 33) + position inside the partition.
        before = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    else:
        before = F.coalesce(F.sum("_v").over(within), F.lit(0))
    ranked = sorted_rows.join(F.broadcast(offsets), "_pid").withColumn("_before", before)
    result = F.col("_offset") + F.col("_before")
    if value is None:
        result = result + F.lit(1)
    return ranked.withColumn(name, result.cast("long")).drop("_v", "_pid", "_mid", "_offset", "_before")


def ordinal_codes(values: DataFrame, column: str, code: str = "code") -> DataFrame:
    """0-based rank of each distinct value of ``column`` in binary string order, as a double."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    ranked = global_prefix(distinct, [F.col(column).asc()], name="_rank")
    return ranked.select(column, (F.col("_rank") - F.lit(1)).cast("double").alias(code))
