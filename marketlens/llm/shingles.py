"""Word shingles of a text as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over their whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words in a text.

    A-Z count as a-z, and words end at ASCII white space.  A text with fewer words has one
    shingle, all its words; null and blank texts have none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    total = np.full(len(parts) - size + 1, size, np.uint64)
    for k in range(size):
        total = mixed(total * _NEXT + hashes[k:len(parts) - size + 1 + k])
    return np.unique(total)
