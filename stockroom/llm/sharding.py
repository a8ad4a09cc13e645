"""Cutting a corpus into shards of nearly equal size with a histogram sort.

Rows are ordered by a key, and a shard is a range of keys.  To find the
boundaries, the bytes below some candidate keys are counted exactly over all
partitions; wherever a shard should end between two candidates, or much lies
between them, new candidates are put there and counted, until every boundary
is as close as asked.  Only then do the rows move, once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.session import work_dir
from stockroom.sources.tables import read_table

#: A task sorts a piece of a shard: so many bytes at most, and no more than this part of a shard.
PIECE_BYTES, PIECES_PER_SHARD = 128 << 20, 8
#: New candidate keys of a round, dealt evenly among the open ranges, and the fewest that each of these gets.
PROBES, LEAST_PROBES = 1 << 16, 15
#: A key has half of its bits from the row's group and half from the row itself.
HALF = 31


def shard_evenly(
    rows: DataFrame,
    shards: int,
    size_col: str = "size",
    together: Sequence[str] = (),
    tolerance: float = 0.001,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's place in its shard without gaps from 0.

    The sums of ``size_col`` of any two shards differ by no more than twice
    ``tolerance`` of a shard, or by the rows at their ends if these are larger; a
    null size counts as 0.  Rows with equal values in ``together`` lie next to
    each other, so that few groups are cut, and otherwise the order is random.  All
    rows and columns are kept, equal rows included; existing columns named
    ``shard`` or ``slot`` are replaced.  There may be fewer rows than shards.
    """
    spark = rows.sparkSession
    row = F.monotonically_increasing_id()
    group, own = (F.shiftrightunsigned(F.xxhash64(*of), 64 - HALF) for of in (together or [row], [row, F.lit("own")]))
    keyed = (
        rows.drop("shard", "slot")
        .withColumn("row key", F.shiftleft(group, HALF).bitwiseOR(own))
        .withColumn("row size", F.coalesce(F.col(size_col), F.lit(0)).cast("long"))
    )
    # Row numbers may change when a lost partition is computed anew, so the keys are kept.
    path = work_dir(spark, "sharding")
    keyed.write.parquet(path)
    keyed = spark.read.parquet(path)
    keys, sizes, counts = _boundaries(keyed.select("row key", "row size"), shards, tolerance, piece_bytes)
    goals = np.arange(1, shards) * sizes[-1] / shards
    ends = keys[_nearest(sizes, goals)]
    # Shards end at candidate keys, so each piece between two of them lies in one shard.
    shard_of_piece = np.searchsorted(ends, keys[:-1], "right")
    first_piece = np.searchsorted(shard_of_piece, shard_of_piece)
    before = counts[:-1] - counts[:-1][first_piece]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece = np.searchsorted(keys, np.asarray(batch["row key"]), "right") - 1
            yield pa.record_batch(
                [*batch.columns, pa.array(piece), pa.array(shard_of_piece[piece].astype(np.int32)), pa.array(before[piece])],
                [*batch.schema.names, "piece", "shard", "slot"],
            )

    added = [T.StructField("piece", T.LongType()), T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())]
    inside = Window.partitionBy("piece").orderBy("row key")
    return (
        keyed.mapInArrow(placed, T.StructType([*keyed.schema, *added]))
        .withColumn("slot", F.col("slot") + F.row_number().over(inside) - 1)
        .drop("row key", "row size", "piece")
    )


def _nearest(sizes: np.ndarray, goals: np.ndarray) -> np.ndarray:
    """For every goal the candidate with the nearest number of bytes below it."""
    after = np.clip(np.searchsorted(sizes, goals), 1, len(sizes) - 1)
    return after - (goals - sizes[after - 1] <= sizes[after] - goals)


def _boundaries(
    keyed: DataFrame, shards: int, tolerance: float, piece_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidate keys in order from 0 to the end, with the bytes and the rows below each.

    What the driver holds grows with the number of shards and pieces, not of rows.
    """
    keys = np.array([0, 1 << 2 * HALF])
    counts, sizes = _below(keyed, keys)
    while True:
        goals = np.arange(1, shards) * sizes[-1] / shards
        after = np.clip(np.searchsorted(sizes, goals), 1, len(sizes) - 1)
        off = np.minimum(goals - sizes[after - 1], sizes[after] - goals)
        wanted = np.diff(sizes) > min(piece_bytes, sizes[-1] / shards / PIECES_PER_SHARD)
        wanted[after[off > tolerance * sizes[-1] / shards] - 1] = True
        # Between two rows nothing can be cut, nor between neighbouring keys.
        wanted &= (np.diff(counts) > 1) & (np.diff(keys) > 1)
        open_pieces = np.flatnonzero(wanted)
        if not len(open_pieces):
            return keys, sizes, counts
        low, width = keys[open_pieces], np.diff(keys)[open_pieces]
        parts = max(LEAST_PROBES, PROBES // len(open_pieces)) + 1
        steps = np.arange(1, parts)
        probes = low[:, None] + width[:, None] // parts * steps + width[:, None] % parts * steps // parts
        keys = np.union1d(keys, probes)
        counts, sizes = _below(keyed, keys)


def _below(keyed: DataFrame, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and bytes below each key, counted over all partitions; the last key counts all."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sizes = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        for batch in batches:
            piece = np.searchsorted(keys, np.asarray(batch.column(0)), "right") - 1
            rows += np.bincount(piece, minlength=len(keys))
            # Sums of a batch stay far below 2**53, so floating point keeps them exact.
            sizes += np.bincount(piece, np.asarray(batch.column(1)), len(keys)).astype(np.int64)
        filled = np.flatnonzero(rows)
        yield pa.record_batch([pa.array(filled), pa.array(rows[filled]), pa.array(sizes[filled])], ["piece", "n", "size"])

    sums = keyed.mapInArrow(counted, "piece long, n long, size long").groupBy("piece").agg(F.sum("n"), F.sum("size"))
    rows, sizes = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    for piece, n, size in sums.collect():
        rows[piece], sizes[piece] = n, size
    return np.cumsum(rows) - rows, np.cumsum(sizes) - sizes


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Deal all documents into shards of nearly equal bytes, equal texts side by side.

    A document's size is that of its text in UTF-8 and 16 bytes more.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text hash"),
    )
    return shard_evenly(docs, shards, together=["text hash"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
