"""Document fingerprints that tell which paragraphs differ between versions.

A fingerprint is an invertible Bloom lookup table: every paragraph's 64-bit
digest is added to three cells that keep a count, the XOR of the digests and
the XOR of their checks.  Subtracting the cells of two versions cancels what
they share.  Peeling takes a digest out of a cell that holds a single one, which
frees others, until all differing digests are found.  If it gets stuck, both
versions are sketched again at four times the size.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from gridwise.llm.successors import with_followers

# Paragraphs end at line breaks and, so that short texts have several, at the
# end of a sentence.
PARAGRAPH = re.compile(r"[^\n.!?]*[\n.!?]+|[^\n.!?]+")
CELLS = 12
GROWTH = 4
TEXT_AT_ONCE = 4 << 20
SCHEMA = (
    "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit finalizer: every input bit moves every output bit."""
    with np.errstate(over="ignore"):
        x = x + np.uint64((salt * 0x9E3779B97F4A7C15) & (2**64 - 1))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class Digests:
    """Distinct paragraph digests of many texts: ``owner[i]`` has ``digest[i]``.

    The second and later occurrences of a paragraph get digests of their own, so
    texts that repeat it differently differ.
    """

    def __init__(self, texts: list[str]):
        found = [[xxhash.xxh3_64_intdigest(p) for p in PARAGRAPH.findall(t)] for t in texts]
        self.sizes = np.array([len(f) for f in found], dtype=np.int64)
        owner = np.repeat(np.arange(len(texts)), self.sizes)
        digest = np.fromiter((d for f in found for d in f), np.uint64, len(owner))
        order = np.lexsort((digest, owner))
        owner, digest = owner[order], digest[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (digest[1:] != digest[:-1])
        place = np.arange(len(owner))
        again = place - np.maximum.accumulate(np.where(new, place, 0))
        self.owner = owner
        self.digest = np.where(again > 0, _mix(digest ^ again.astype(np.uint64), 5), digest)

    def sketch(self, of: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts, digests and checks of the texts numbered ``of``, ``cells`` each."""
        starts = np.searchsorted(self.owner, of)
        sizes = self.sizes[of]
        row = np.repeat(np.arange(len(of)), sizes)
        taken = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(len(row))
        table = (np.zeros(len(of) * cells, np.int64), np.zeros(len(of) * cells, np.uint64), np.zeros(len(of) * cells, np.uint64))
        _add(table, row, self.digest[taken], np.ones(len(row), np.int64), cells)
        return table


def _add(table, row, digest, sign, cells) -> None:
    third, check = cells // 3, _mix(digest, 4)
    for k in range(3):
        at = row * cells + k * third + (_mix(digest, k + 1) % np.uint64(third)).astype(np.int64)
        np.add.at(table[0], at, sign)
        np.bitwise_xor.at(table[1], at, digest)
        np.bitwise_xor.at(table[2], at, check)


def peel(table, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of differing digests per row of a subtracted table, and if all were found."""
    count, digest, check = table
    rows = len(count) // cells
    found = np.zeros(rows, np.int64)
    while True:
        pure = np.flatnonzero((np.abs(count) == 1) & (check == _mix(digest, 4)))
        if not len(pure):
            break
        row = pure // cells
        order = np.lexsort((digest[pure], row))
        pure, row = pure[order], row[order]
        first = np.ones(len(pure), bool)
        first[1:] = (row[1:] != row[:-1]) | (digest[pure][1:] != digest[pure][:-1])
        pure, row = pure[first], row[first]
        found += np.bincount(row, minlength=rows)
        _add(table, row, digest[pure].copy(), -count[pure], cells)
    left = (count != 0) | (digest != 0) | (check != 0)
    return found, ~left.reshape(rows, cells).any(axis=1)


def likeness(a: Digests, b: Digests, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shared share of the paragraphs of texts ``left`` of ``a`` and ``right`` of ``b``.

    1 for equal texts, two empty ones included, and 0 if nothing is shared.
    """
    both = a.sizes[left] + b.sizes[right]
    differing = np.zeros(len(left), np.int64)
    todo, cells = np.arange(len(left)), CELLS
    while len(todo):
        x, y = a.sketch(left[todo], cells), b.sketch(right[todo], cells)
        found, whole = peel((x[0] - y[0], x[1] ^ y[1], x[2] ^ y[2]), cells)
        differing[todo[whole]] = found[whole]
        todo, cells = todo[~whole], cells * GROWTH
    common = (both - differing) / 2
    return np.where(both > 0, common / np.maximum(common + differing, 1), 1.0)


def fingerprint_strings(digests: Digests, n: int) -> list[str]:
    """Base-64 of the smallest table of texts 0 to n - 1: counts, digests, checks."""
    count, digest, check = (c.reshape(n, CELLS) for c in digests.sketch(np.arange(n), CELLS))
    packed = np.concatenate([count.astype("<i4").view(np.uint8), digest.astype("<u8").view(np.uint8), (check >> np.uint64(32)).astype("<u4").view(np.uint8)], axis=1)
    return [base64.b64encode(row.tobytes()).decode() for row in packed]


def _describe(keys: list, texts: list[str], follower: str) -> pa.RecordBatch:
    """Results for ``texts``, each followed by the next and the last by ``follower``."""
    nexts = [*texts[1:], follower]
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, nexts, strict=True)]
    own, changed = Digests([*texts, follower]), Digests(edited)
    rows = np.arange(len(texts))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(keys, pa.int64()),
            pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array(fingerprint_strings(own, len(texts))),
            pa.array(fingerprint_strings(changed, len(texts))),
            pa.array(likeness(own, changed, rows, rows)),
            pa.array(likeness(own, own, rows, rows + 1)),
        ],
        ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, texts, held, block = [], [], 0, None
    for batch in batches:
        for b, follows, key, text in zip(*(batch[c] for c in ("block", "follower", "key", "value")), strict=True):
            b, text = b.as_py(), text.as_py() or ""
            if texts and b != block:
                raise RuntimeError(f"no text follows block {block}")
            if texts and (follows.as_py() or held > TEXT_AT_ONCE):
                yield _describe(keys, texts, text)
                keys, texts, held = [], [], 0
            block = b
            if not follows.as_py():
                keys.append(key.as_py())
                texts.append(text)
                held += len(text)
    if texts:
        raise RuntimeError(f"no text follows block {block}")


def fingerprint_edits(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    The edited version has its last half (rounded down) replaced by as much of
    the start of the next text in key order; the first follows the last.
    ``near_edited`` and ``near_next`` are the shares of paragraphs that the text
    shares with its edited version and with the next text.  A null text counts
    as empty.  Equal texts have equal fingerprints.  Rows with equal keys follow
    each other in the order of their texts.
    """
    return with_followers(df, key, text).mapInArrow(_stream, SCHEMA)
