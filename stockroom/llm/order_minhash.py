"""Fingerprints that follow edit distance: order MinHash.

A text's k-mers (runs of ``KMER`` code points) are numbered by occurrence, so
repeats count, and hashed.  Each signature part takes the k-mers with the
smallest hashes from its own starting point on the hash circle, puts them back
in text order and hashes the tuple.  Two texts agree in a part only if they
share those k-mers in the same order, which is what edit distance rewards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KMER = 6
PARTS = 64
TUPLE = 2
PART_DIGITS = 4

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * _FACTOR
    values = (values ^ (values >> np.uint64(29))) * _FACTOR
    return values ^ (values >> np.uint64(32))


def signature(text: str | None) -> str:
    """Order-MinHash signature of a whole text: ``PARTS`` hashes of four hex digits.

    Equal texts have equal signatures.  A text shorter than a k-mer counts as
    one k-mer, and a null text as empty.  Memory grows with the text's length.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    count = max(1, len(codes) - KMER + 1)
    kmers = np.full(count, len(codes) if len(codes) < KMER else KMER, np.uint64)
    for shift in range(min(KMER, len(codes))):
        window = codes[shift : shift + count] if len(codes) >= KMER else codes[shift : shift + 1]
        kmers = kmers * _FACTOR + window
    kmers = _mixed(kmers)

    # Sorting hashes whose low bits hold the position keeps repeats in text order.
    places = np.uint64(max(1, count.bit_length()))
    low = (np.uint64(1) << places) - np.uint64(1)
    ordered = np.sort((kmers & ~low) | np.arange(count, dtype=np.uint64))
    position = ordered & low
    first = np.append(True, ordered[1:] >> places != ordered[:-1] >> places)
    index = np.arange(count)
    occurrence = index - np.maximum.accumulate(np.where(first, index, 0))
    hashes = _mixed(kmers[position] * _FACTOR + occurrence.astype(np.uint64))

    circle = np.sort((hashes & ~low) | position)
    starts = np.searchsorted(circle, np.arange(PARTS, dtype=np.uint64) << np.uint64(58))
    chosen = circle[(starts[:, None] + np.arange(TUPLE)) % count] & low
    chosen.sort(axis=1)
    parts = np.zeros(PARTS, np.uint64)
    for place in range(TUPLE):
        parts = _mixed(parts + kmers[chosen[:, place]] + np.uint64(place + 1))
    return (parts >> np.uint64(48)).astype(">u2").tobytes().hex()


def fingerprints(docs: DataFrame, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the signature of every text; all rows and columns are kept, ``out`` is replaced if present."""

    def signatures(texts: pa.Array) -> pa.Array:
        return pa.array([signature(text.as_py()) for text in texts], pa.string())

    return docs.withColumn(out, F.arrow_udf(signatures, "string")(F.col(text_col)))


def likeness(left: Column, right: Column) -> Column:
    """Share of equal signature parts, from 0 to 1; null if either signature is."""
    same = [
        F.when(F.substring(left, at, PART_DIGITS) == F.substring(right, at, PART_DIGITS), 1).otherwise(0)
        for at in range(1, PARTS * PART_DIGITS, PART_DIGITS)
    ]
    both = left.isNotNull() & right.isNotNull()
    return F.when(both, sum(same[1:], same[0]) / F.lit(float(PARTS)))
