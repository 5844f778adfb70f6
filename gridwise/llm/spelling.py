"""Hashed spelling features of many words at once."""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np

SIGNS = "0123456789.,;:!?\"'()[]{}<>|/\\-_*#&%$+=~`@^"


@dataclass
class Spellings:
    """Features of words, one row of ``runs`` for every byte of a word in <>.

    Column n of ``runs`` holds the run of n + 2 bytes from there on, so runs with
    a bracket are the word's affixes.  ``whole`` is the word itself and
    ``lettered`` is false for words without a letter, which have no features.
    """

    runs: np.ndarray
    starts: np.ndarray
    whole: np.ndarray
    lettered: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts)), np.diff(np.append(self.starts, len(self.runs))))


def spell(words: list[str], bits: int) -> Spellings:
    """Features of each word in lower case, without signs and digits around it.

    Features are numbers below ``2**bits``; that number itself stands for none.
    """
    none = 1 << bits
    cores = [w.lower().strip(SIGNS) for w in words]
    lettered = np.array([c.isalpha() or any(map(str.isalpha, c)) for c in cores], bool)
    marked = [f"<{c}>".encode() for c in cores]
    sizes = np.array([len(m) for m in marked], np.int64)
    starts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(marked) + bytes(3), np.uint8).astype(np.uint32)
    count = len(data) - 3
    left = np.repeat(starts + sizes, sizes) - np.arange(count)
    quiet = np.repeat(~lettered, sizes)
    runs = np.empty((count, 3), np.int32)
    run = data[:count] + np.uint32(1)
    for n in range(3):
        run = run * np.uint32(0x01000193) + data[n + 1 : n + 1 + count] + np.uint32(1)
        mixed = (run ^ (run >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        runs[:, n] = np.where((left < n + 2) | quiet, none, mixed >> np.uint32(32 - bits))
    whole = np.array([crc32(m) % none for m in marked], np.int64)
    return Spellings(runs, starts, np.where(lettered, whole, none), lettered)
