"""Consecutive 1-based positions in a global order, computed without a
single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the frame is range-partitioned and sorted (``orderBy``), each row gets
its index within its partition, and each partition's starting offset is the
running total of the (few) partition sizes, broadcast back to the rows. The
sorted frame is checkpointed first so that both passes see the same
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallspark.plans.workspace import shared_root


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    spark = df.sparkSession
    shared_root(spark)
    ordered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id is (partition index << 33) + index within the partition.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    # One row per partition: a bounded, broadcastable table.
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + F.lit(1)).cast("long"))
        .drop("_pid", "_mid", "_off")
    )
