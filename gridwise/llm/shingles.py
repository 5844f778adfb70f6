"""Word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words of a text.

    Words end at ASCII white space and A-Z count as a-z.  A text with fewer words
    is one shingle; a null text or one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = len(found) - words + 1
    runs = hashes[:n].copy()
    for i in range(1, words):
        runs *= STEP
        runs += hashes[i : i + n]
    runs = mixed(runs)
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]
