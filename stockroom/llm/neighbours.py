"""Each row together with the one that follows it in order, without sorting all rows in one place."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block, and the most blocks, whose boundaries are sent to every task.
ROWS_PER_BLOCK, MOST_BLOCKS = 2000, 20_000


def with_next(
    docs: DataFrame,
    id_col: str,
    values: Sequence[str],
    tie: str,
    out: str = "next",
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add a struct ``out`` with the ``values`` of the row with the next larger ``id_col``, a whole number.

    After the last row comes the first.  Null ids come last, and rows with one id
    are in the order of ``tie``, a number that follows from the row.  Every row is kept.
    Blocks of ids are cut where they hold about equally many rows; the first row of
    each block is repeated at the end of the block before, so texts move once.
    ``prepare`` may add columns to the rows before they move; ``values`` can name these.
    """
    blocks = min(MOST_BLOCKS, docs.count() // ROWS_PER_BLOCK + 1)
    shares = [i / blocks for i in range(1, blocks)] or [0.5]
    cuts = docs.agg(F.percentile_approx(id_col, shares, 10 * blocks + 1000)).first()[0] or []
    bounds = np.unique(np.array(cuts if blocks > 1 else [], np.int64))

    def place(ids: pa.Array) -> pa.Array:
        block = np.searchsorted(bounds, np.asarray(pc.fill_null(ids, 0)), "right")
        return pc.if_else(pc.is_null(ids), len(bounds) + 1, pa.array(block))

    block = F.arrow_udf(place, "long")(F.col(id_col).cast("long"))
    placed = docs.withColumn("block", block).withColumn("place", F.struct(F.lit(False).alias("after"), id_col, tie))
    firsts = placed.select("block", "place").groupBy("block").agg(F.min("place").alias("place"))
    # One row a block, so this window is no longer than the list of boundaries.
    before = F.lag("block").over(Window.orderBy("block"))
    heads = firsts.select("place", F.coalesce(before, firsts.agg(F.max("block")).scalar()).alias("block before"))
    repeated = (
        placed.join(F.broadcast(heads), "place")
        .dropDuplicates(["block"])
        .withColumn("block", F.col("block before"))
        .withColumn("place", F.struct(F.lit(True).alias("after"), id_col, tie))
    )
    inside = Window.partitionBy("block").orderBy("place")
    every = prepare(placed.unionAll(repeated.select(placed.columns)))
    # Taken one by one: a struct of them would be built, and moved, beside the columns themselves.
    following = F.struct(*(F.lead(value).over(inside).alias(value) for value in values))
    return every.withColumn(out, following).where("NOT place.after").drop("block", "place")
