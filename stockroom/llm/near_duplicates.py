"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most three bits differ in at most three of their
eight bytes, so at least five positional bytes are shared.  An inverted index
over single (position, byte) entries would have only 2,048 posting lists, each
a growing share of the corpus.  The postings here therefore hold sets of
positions: the 14 quadruples of byte positions whose numbers cancel under
exclusive or.  Any three positions lie in exactly one such quadruple, so two
fingerprints within three bits always agree in all bytes outside one of them
and meet in that posting list.  For every pair that meets, the shared bytes
are tallied, pairs below the guaranteed five are dropped, and the rest are
verified by their bit distance.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.llm.simhash import simhash
from stockroom.operators.components import connected_components
from stockroom.session import checkpoint_root
from stockroom.sources.tables import read_table

MAX_BITS = 3
SHARED_BYTES = 8 - MAX_BITS
CROWDED = 500


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links between fingerprints
    that differ in at most ``max_bits`` (0 to 3) bits.  Only the id and text
    columns are read, so other columns may have any name.  Null and wordless
    texts have fingerprint zero and group like any other; repeated rows stay;
    an empty table gives an empty result.  A null id never names a group unless
    the group has no other.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    checkpoint_root(docs.sparkSession)
    hashed = F.udf(lambda text: simhash(text, shingle_words), T.LongType())
    prints = docs.select(
        F.col(id_col).alias("id"), hashed(F.col(text_col)).alias("print")
    ).checkpoint()
    firsts = prints.groupBy("print").agg(F.min("id").alias("first_id"))

    groups = connected_components(links(firsts.select("print"), max_bits))
    grouped = firsts.join(groups, firsts["print"] == groups["node"])
    roots = grouped.groupBy("root").agg(F.min("first_id").alias("group_id"))
    moved = groups.join(roots, "root").select(F.col("node").alias("print"), "group_id")
    classes = firsts.join(moved, "print", "left").select(
        "print", F.coalesce("group_id", "first_id").alias("component_id")
    )
    return prints.join(classes, "print").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints within ``max_bits`` bits.

    ``prints`` holds each fingerprint once in its only column.  Members of a
    posting list longer than ``CROWDED`` are compared through a second index
    over half-bytes instead, whose lists share 48 of the 64 bits.
    """
    prints = prints.toDF("print")
    posted = _postings(prints, 8)
    sizes = posted.groupBy("block", "shared").count()
    short = posted.join(sizes.where(F.col("count").between(2, CROWDED)), ["block", "shared"])
    crowd = posted.join(sizes.where(F.col("count") > CROWDED), ["block", "shared"])
    finer = _postings(crowd.select("print").distinct(), 16)

    differing = F.col("a").bitwiseXOR(F.col("b"))
    met = _meeting(short).unionAll(_meeting(finer))
    return (
        met.where(_shared_bytes(differing) >= SHARED_BYTES)
        .where(F.bit_count(differing) <= max_bits)
        .distinct()
    )


def _postings(prints: DataFrame, parts: int) -> DataFrame:
    """Index each fingerprint by its bits outside every quadruple of its ``parts`` parts."""
    width = 64 // parts
    part = (1 << width) - 1
    entries = []
    for block in combinations(range(parts), 4):
        if block[0] ^ block[1] ^ block[2] ^ block[3] == 0:
            kept = ((1 << 64) - 1) ^ sum(part << (width * p) for p in block)
            signed = kept - (1 << 64) if kept >> 63 else kept
            shared = F.col("print").bitwiseAND(F.lit(signed).cast("long"))
            entries.append(F.struct(F.lit(len(entries)).alias("block"), shared.alias("shared")))
    return prints.select("print", F.inline(F.array(*entries)))


def _meeting(posted: DataFrame) -> DataFrame:
    left = posted.select("block", "shared", F.col("print").alias("a"))
    right = posted.select("block", "shared", F.col("print").alias("b"))
    return left.join(right, ["block", "shared"]).where("a < b").select("a", "b")


def _shared_bytes(differing: Column) -> Column:
    """How many of the eight bytes are equal, given the exclusive or of two fingerprints."""
    equal = [
        F.when(differing.bitwiseAND(F.lit((255 << s) - (1 << 64 if s == 56 else 0))) == 0, 1).otherwise(0)
        for s in range(0, 64, 8)
    ]
    return sum(equal[1:], equal[0])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most three bits apart."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
