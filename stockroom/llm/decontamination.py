"""Finding benchmark items inside documents.

Every item is sought with windows of its own size; a document shorter than the
item is one window as a whole.  A window and the items of the size sought get SimHash fingerprints over their five-word shingles; a multi-index
over 20 blocks of three or four bits finds every pair of fingerprints within 19
bits, since two such fingerprints agree in at least one block.  Pairs are then
verified by the exact similarity of their shingles, weighted by occurrence.

Fingerprinting every window of every size would read each text hundreds of
times.  A window can only reach the similarity if enough of its shingles occur
in some item, so a bit filter over all item shingles, whose size is bounded,
first passes over windows with too few; it never drops a match.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.characters import character_table, code_points
from stockroom.session import checkpoint_root
from stockroom.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BLOCKS = 20
MOST_BITS = BLOCKS - 1
#: The filter has 64 bits for every item shingle, up to 16 MB in all.
FILTER_BITS = (12, 27)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def word_character(character: str) -> bool:
    return character.isalnum() or character == "_"


def shingles(text: str, in_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, in order, with their starts and ends in the text.

    Words are runs of letters, digits and underscores in lower case.  All words
    are hashed at once: a word's part of a running polynomial, moved to the start.
    """
    codes = code_points(text)
    edges = np.flatnonzero(np.diff(in_words[codes].astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    powers = np.multiply.accumulate(np.full(len(codes) + 1, _FACTOR))
    moves = np.multiply.accumulate(np.full(len(codes) + 1, _INVERSE))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers[:-1], dtype=np.uint64)))
    words = (sums[ends] - sums[starts]) * moves[starts]
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    hashed = np.zeros(count, np.uint64)
    for shift in range(SHINGLE_WORDS):
        hashed = (hashed ^ words[shift : shift + count]) * _FACTOR
        hashed ^= hashed >> np.uint64(31)
    return hashed, starts[:count], ends[SHINGLE_WORDS - 1 :]


def simhash(hashes: np.ndarray) -> int:
    """Fingerprint of a window's shingles, each counted as often as it occurs, as a signed integer."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    packed = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes))
    return int.from_bytes(packed.tobytes(), "big", signed=True)


def weighted_similarity(left: list[int], right: list[int]) -> float:
    """Shared over total occurrences of shingles."""
    a, b = Counter(left), Counter(right)
    return (a & b).total() / max(1, (a | b).total())


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Benchmark items (``item_id, text``) that occur in documents.

    Returns one row per document and item found: the id, ``item_id``, the best
    ``similarity`` and ``start`` and ``end`` of that window in code points.
    Documents without one do not appear.  Items and documents with fewer than
    five words, null texts and null ids match nothing; repeated rows are
    reported once.  Only the named columns are read.
    """
    checkpoint_root(docs.sparkSession)
    in_words = character_table(word_character)
    listed = F.udf(
        lambda text: shingles(text, in_words)[0].view(np.int64).tolist(), T.ArrayType(T.LongType())
    )
    known = (
        items.where("text is not null and item_id is not null")
        .select("item_id", listed("text").alias("grams"))
        .where("size(grams) > 0")
        .checkpoint()
    )
    sizes = sorted(row[0] for row in known.select(F.size("grams")).distinct().collect())
    bits, present = _shingle_filter(known)

    def least(window: int, size: int) -> int:
        """Shingles that a window must share with an item of a size to be as similar as asked."""
        return math.ceil(similarity * (window + size) / (1 + similarity) - 1e-9)

    def listed_at(grams: np.ndarray, size: int) -> np.ndarray:
        cell = filter_cells(grams, size, bits)
        return (present[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def likely(grams: np.ndarray) -> Iterator[tuple[int, int]]:
        """Start of the windows with enough shingles of items of a size, and that size."""
        hits = np.flatnonzero(listed_at(grams, 0))
        for size in sizes:
            window = min(size, len(grams))
            shared = least(window, size)
            if shared > len(hits):
                break
            own = hits[listed_at(grams[hits], size)]
            if len(own) >= shared:
                before = np.cumsum(np.bincount(own + 1, minlength=len(grams) + 1))
                for start in np.flatnonzero(before[window:] - before[:-window] >= shared):
                    yield int(start), size

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                grams, starts, ends = shingles(text, in_words)
                rows = []
                for at, size in likely(grams):
                    inside = grams[at : at + size]
                    place = int(starts[at]), int(ends[at + len(inside) - 1])
                    rows.append((doc, *place, size, simhash(inside), inside.view(np.int64).tolist()))
                for first in range(0, len(rows), 1000):
                    columns = zip(*rows[first : first + 1000])
                    yield pa.record_batch(
                        [pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema
                    )

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).dropna()
    id_type = T.StructType([texts.schema["doc"]])
    schema = pa.schema(
        [
            ("doc", pa.string() if id_type[0].dataType == T.StringType() else pa.int64()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("size", pa.int32()),
            ("print", pa.int64()),
            ("grams", pa.list_(pa.int64())),
        ]
    )
    id_name = "string" if id_type[0].dataType == T.StringType() else "bigint"
    found = texts.withColumn("doc", F.col("doc").cast(id_name)).mapInArrow(
        windows, f"doc {id_name}, start bigint, end bigint, size int, print bigint, grams array<bigint>"
    ).checkpoint()

    # Copies of a passage give equal windows, which are compared once.
    distinct = found.select("size", "print", "grams").distinct()
    alike = F.udf(weighted_similarity, T.DoubleType())
    prints = F.udf(lambda grams: simhash(np.array(grams, np.int64).view(np.uint64)), T.LongType())
    indexed = known.select(
        "item_id", F.size("grams").alias("size"), F.col("grams").alias("item"), prints("grams").alias("item_print")
    )
    pairs = (
        _in_blocks(distinct, "print")
        .join(_in_blocks(indexed, "item_print"), ["size", "block", "part"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= MOST_BITS)
        .select("size", "print", "grams", "item_id", "item")
        .distinct()
        .select("size", "print", "grams", "item_id", alike("grams", "item").alias("similarity"))
        .where(F.col("similarity") >= similarity)
    )
    best = F.struct("similarity", (-F.col("start")).alias("before"), "end")
    return (
        found.join(pairs, ["size", "print", "grams"])
        .groupBy("doc", "item_id")
        .agg(F.max(best).alias("best"))
        .select(
            F.col("doc").alias(id_col),
            "item_id",
            F.col("best.similarity").alias("similarity"),
            (-F.col("best.before")).alias("start"),
            "best.end",
        )
    )


def filter_cells(grams: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Where the filter notes shingles as part of an item of a size, or of any item (0)."""
    return ((grams ^ np.uint64(size)) * _FACTOR) >> np.uint64(64 - bits)


def _shingle_filter(known: DataFrame) -> tuple[int, np.ndarray]:
    """Number of hash bits, and a bit set of all item shingles by those bits."""
    count = known.agg(F.sum(F.size("grams"))).first()[0] or 0
    bits = min(max(FILTER_BITS[0], (64 * count).bit_length()), FILTER_BITS[1])

    def noted(grams):
        hashed = np.array(grams, np.int64).view(np.uint64)
        both = [filter_cells(hashed, size, bits) for size in (0, len(grams))]
        return np.concatenate(both).astype(np.int64).tolist()

    cells = known.select(F.explode(F.udf(noted, T.ArrayType(T.LongType()))("grams")).alias("cell"))
    bit = F.call_function("shiftleft", F.lit(1), F.col("cell").bitwiseAND(F.lit(7)).cast("int"))
    rows = cells.groupBy(F.shiftright("cell", 3).alias("byte")).agg(F.bit_or(bit).alias("bits"))
    present = np.zeros(1 << (bits - 3), np.uint8)
    for row in rows.toLocalIterator():
        present[row["byte"]] = row["bits"]
    return bits, present


def _in_blocks(prints: DataFrame, print_col: str) -> DataFrame:
    """One row for each block of bits of every fingerprint."""
    edges = [64 * b // BLOCKS for b in range(BLOCKS + 1)]
    parts = F.array(
        *(
            F.shiftright(print_col, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
            for low, high in zip(edges, edges[1:])
        )
    )
    return prints.select("*", F.posexplode(parts).alias("block", "part"))


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
