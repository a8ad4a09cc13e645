"""Order-dependent operations that stay distributed.

A running total over a global order would, written as an unpartitioned window,
pull every row into one task.  :func:`running_total` instead range-partitions
the rows with a distributed sort, sums each partition, turns those few
partition sums into offsets, and finishes with a window inside each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import checkpoint_root


def running_total(df: DataFrame, order: Sequence[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including this one.

    ``order`` must be a total order (include a unique tie-breaker).  The sorted
    rows are checkpointed to the shared checkpoint folder so that their
    partition numbers are fixed before partition offsets are computed.
    """
    checkpoint_root(df.sparkSession)
    ranked = df.orderBy(*order).withColumn("__part", F.spark_partition_id()).checkpoint()
    sums = ranked.groupBy("__part").agg(F.sum(value).alias("__part_sum"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the broadcast side is bounded by the partition count.
    offsets = sums.select(
        "__part", F.coalesce(F.sum("__part_sum").over(before), F.lit(0)).alias("__offset")
    )
    inside = (
        Window.partitionBy("__part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ranked.join(F.broadcast(offsets), "__part")
        .withColumn(out, F.col("__offset") + F.sum(value).over(inside))
        .drop("__part", "__offset")
    )


def match_segments(givers: DataFrame, takers: DataFrame, line: Sequence[str]) -> DataFrame:
    """Match what givers have with what takers need, in order, on every ``line``.

    Both sides hold consecutive segments of a line: their running ``end`` and a
    column ``giver`` or ``taker`` that says whose they are.  Returns one row for
    every overlap: the line, ``giver``, ``taker``, its ``end`` and its
    ``units``.  Neither side is compared pair by pair; the window over a line
    holds its segments only.
    """
    ends = givers.select(*line, "end", "giver").unionByName(
        takers.select(*line, "end", "taker"), allowMissingColumns=True
    )
    along = Window.partitionBy(*line).orderBy("end")
    ahead = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return ends.select(
        *line,
        F.first("giver", ignorenulls=True).over(ahead).alias("giver"),
        F.first("taker", ignorenulls=True).over(ahead).alias("taker"),
        "end",
        (F.col("end") - F.coalesce(F.lag("end").over(along), F.lit(0))).alias("units"),
    ).where("units > 0 AND giver IS NOT NULL AND taker IS NOT NULL")
