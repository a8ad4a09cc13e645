"""SimHash fingerprints of texts."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash

SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash over word shingles, as a signed integer.

    Letters A-Z are lower-cased and words end at ASCII white space.  Every
    shingle counts as often as it occurs.  A text with fewer words than a
    shingle is one shingle; a null text or one without words has fingerprint 0.
    Memory stays bounded for any length: bits are counted block by block.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[size:]
    digest = xxhash.xxh64_digest
    ones = np.zeros(64, np.int64)
    for first in range(0, len(ends), SHINGLES_AT_ONCE):
        last = first + SHINGLES_AT_ONCE
        hashes = b"".join(
            [digest(joined[s : e - 1], SEED) for s, e in zip(starts[first:last], ends[first:last])]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > len(ends))
    return int.from_bytes(packed.tobytes(), "big", signed=True)
