"""Exact byte-pair token counts by finite-state transducers.

Two deterministic machines are compiled from a byte-level vocabulary.  The
splitter reads classes of characters and tells where words start.  The counter
reads the bytes of a word; its transitions carry the number of tokens that a
byte adds to the word's encoding, or takes from it by a merge, so that the
numbers along a word add up to its count.

Texts are read as many chunks side by side.  A chunk's entry state is unknown at
first, so the splitter maps every possible entry state to an exit state, and a
prefix scan that composes these maps settles all entries.  The counter starts
anew at every word.  Its states are compiled when a text first needs them and
forgotten when there are more than ``MAX_STATES``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

MAX_STATES = 300_000
SLOTS = 1 << 21
SPREAD = 0x2545F4914F6CDD1D
CHUNK = 256
TEXT_AT_ONCE = 2 << 20
MIDDLE = 1 << 15

# What the splitter tells apart.  Word splits treat 's, 't, 'm, 'd, 're, 've and
# 'll at the start of a word as words of their own.  END closes a text.
LETTER, STMD, RV, L, E, DIGIT, SPACE, BLANK, OTHER, QUOTE, END = range(11)
# Its states: a new word must start; in a run of letters, digits, other signs or
# white space; after a space that joins the next run; after a quote that starts a
# word; before the last letter of 're, 've or 'll.
FREE, LETTERS, DIGITS, SIGNS, WHITE, JOINING, QUOTED, CLOSING = range(8)
CLOSES = {RV: E, L: L}


def split_step(state: int, sign: int, following: int) -> tuple[int, bool]:
    """The splitter's next state, and if a word starts at ``sign``."""
    if sign == END:
        return FREE, True
    if sign in (SPACE, BLANK):
        if following in (SPACE, BLANK, END):
            return WHITE, state != WHITE
        return (JOINING if sign == SPACE else FREE), True
    if sign <= E:
        if state == CLOSING or (state == QUOTED and sign == STMD):
            return FREE, False
        if state == QUOTED and CLOSES.get(sign) == following:
            return CLOSING, False
        return LETTERS, state not in (LETTERS, JOINING)
    if sign == DIGIT:
        return DIGITS, state not in (DIGITS, JOINING)
    if state in (SIGNS, JOINING, QUOTED):
        return SIGNS, False
    return (QUOTED if sign == QUOTE else SIGNS), True


@cache
def splitter() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of every code point, and the splitter's states and starts by symbol."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    signs = np.full(0x110000, OTHER, np.uint8)
    for pattern, sign in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\p{White_Space}+", BLANK)):
        for run in regex.finditer(pattern, every):
            a, b = ord(run[0][0]), ord(run[0][-1])
            signs[a : b + 1] = sign
    for letters, sign in (("stmd", STMD), ("rv", RV), ("l", L), ("e", E), (" ", SPACE), ("'", QUOTE)):
        signs[[ord(c) for c in letters]] = sign
    steps = [[split_step(s, a, b) for s in range(8)] for a in range(11) for b in range(11)]
    table = np.array(steps, np.uint8)
    return signs, np.ascontiguousarray(table[:, :, 0]), np.ascontiguousarray(table[:, :, 1])


def word_starts(signs: np.ndarray) -> np.ndarray:
    """True where a word starts, for the classes of texts that each close with END."""
    _, states, starts = splitter()
    width = -(-len(signs) // CHUNK)
    symbols = np.full(width * CHUNK, END * 11 + END, np.uint8)
    symbols[: len(signs) - 1] = signs[:-1] * 11 + signs[1:]
    symbols = np.ascontiguousarray(symbols.reshape(width, CHUNK).T)
    maps = np.tile(np.arange(8, dtype=np.uint8), (width, 1))
    for column in symbols:
        maps = states[column[:, None], maps]
    reach = 1
    while reach < width:
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.concatenate([[FREE], maps[:-1, FREE]]).astype(np.uint8)
    found = np.empty((CHUNK, width), bool)
    for i, column in enumerate(symbols):
        found[i] = starts[column, state]
        state = states[column, state]
    return found.T.ravel()[: len(signs)]


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class Counter:
    """Counts the tokens of words, one byte at a time.

    The last token of a prefix's encoding is the one token that ends there and
    keeps the token before it: encoding the two together gives the same two.  A
    state therefore holds, for every place where a longer token may still have
    started, the part of that token read so far, the token before it, and how
    many tokens less its encoding has.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        signs = byte_symbols()
        plain = lambda token: bytes(signs[c] for c in token)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        self.ranks = {(plain(a), plain(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.special = [t["content"] for t in model["added_tokens"]]
        # Of every token, the parts at its right and left edge from a byte up, each
        # with the rank of the merge that absorbs it.
        never = len(pairs)
        self.right = {bytes([b]): ((bytes([b]), never),) for b in range(256)}
        self.left = dict(self.right)
        for (a, b), rank in self.ranks.items():
            self.right[a + b] = (*self.right[b][:-1], (b, rank), (a + b, never))
            self.left[a + b] = (*self.left[a][:-1], (a, rank), (a + b, never))
        self.begun = {t[:i] for t in self.right for i in range(1, len(t))}
        self.forget()

    def forget(self) -> None:
        self.numbers, self.states = {}, []
        self.keys, self.moves = np.full(SLOTS, -1, np.int64), np.zeros(SLOTS, np.int64)
        self.filled = 0
        self.number(((b"", None, 0),))

    def number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def keeps(self, before: bytes, token: bytes) -> bool:
        """False if a merge across the border comes before those inside the tokens.

        Of equal merges the leftmost comes first.
        """
        for a, a_ends in self.right[before]:
            for b, b_ends in self.left[token]:
                rank = self.ranks.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def compile(self, state: int, byte: int) -> int:
        """Next state and tokens added, as one number."""
        last, added, open_tokens = None, 0, []
        for part, before, less in self.states[state]:
            part += bytes([byte])
            if last is None and part in self.right and (before is None or self.keeps(before, part)):
                last, added = part, less + 1
            if part in self.begun:
                open_tokens.append((part, before, less))
        after = (*((p, b, less - added) for p, b, less in open_tokens), (b"", last, 0))
        return self.number(after) << 16 | (added + MIDDLE)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is in the hash table, or the free slot where it belongs."""
        at = (keys * SPREAD >> 40) & (SLOTS - 1)
        off = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        while len(off):
            at[off] = (at[off] + 1) & (SLOTS - 1)
            there = self.keys[at[off]]
            off = off[(there != keys[off]) & (there >= 0)]
        return at

    def advance(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        keys = state << 8 | byte
        at = self.slots(keys)
        new = np.unique(keys[self.keys[at] < 0])
        for key in new.tolist():
            slot = (key * SPREAD >> 40) & (SLOTS - 1)
            while self.keys[slot] >= 0:
                slot = (slot + 1) & (SLOTS - 1)
            self.keys[slot], self.moves[slot] = key, self.compile(key >> 8, key & 255)
            self.filled += 1
        return self.moves[self.slots(keys) if len(new) else at]

    def added_tokens(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens that each byte adds, words starting where ``starts`` is true."""
        words = np.flatnonzero(starts)
        first = words[np.unique(np.searchsorted(words, np.arange(0, len(data), CHUNK)).clip(max=len(words) - 1))]
        lengths = np.diff(np.append(first, len(data)))
        order = np.argsort(-lengths, kind="stable")
        first, lengths = first[order], lengths[order]
        added = np.zeros(len(data), np.int32)
        state = np.zeros(len(first), np.int64)
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        for i, n in enumerate(running):
            if len(self.states) > MAX_STATES or self.filled > SLOTS // 2:
                used, state = np.unique(state, return_inverse=True)
                held = [self.states[s] for s in used]
                self.forget()
                state = np.array([self.number(s) for s in held], np.int64)[state]
            at = first[:n] + i
            moves = self.advance(np.where(starts[at], 0, state[:n]), data[at])
            state = moves >> 16
            added[at] = (moves & 0xFFFF) - MIDDLE
        return added

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; special tokens inside a text count as one."""
        special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        pieces, owner, tokens = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = special.split(text)
            tokens[i] = len(parts) - 1
            pieces += parts
            owner += [i] * len(parts)
        points = np.frombuffer("\n".join([*pieces, ""]).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        signs = splitter()[0][points]
        signs[ends] = END
        sizes = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        places = np.cumsum(sizes) - sizes
        data = np.frombuffer("\n".join([*pieces, ""]).encode(), np.uint8).astype(np.int64)
        starts = np.zeros(len(data), bool)
        starts[places[word_starts(signs)]] = True
        added = self.added_tokens(data, starts)
        added[places[ends]] = 0
        np.add.at(tokens, owner, np.add.reduceat(added, np.concatenate([[0], places[ends][:-1] + 1]), dtype=np.int64))
        return tokens


counter = cache(Counter)


def slices(text: str) -> list[str]:
    """A long text cut before spaces that end a word, where no token crosses."""
    out, at = [], 0
    while len(text) - at > TEXT_AT_ONCE and (cut := re.compile(r"(?<=[a-z]) ").search(text, at + TEXT_AT_ONCE)):
        out.append(text[at : cut.start()])
        at = cut.start()
    return [*out, text[at:]]


def _counted(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() or "" for t in batch["text"]]
        tokens, held, size, owners = np.zeros(len(texts), np.int64), [], 0, []
        for i, text in enumerate(texts):
            for part in slices(text):
                held.append(part)
                owners.append(i)
                size += len(part)
                if size >= TEXT_AT_ONCE:
                    np.add.at(tokens, owners, counter(path).count(held))
                    held, size, owners = [], 0, []
        if held:
            np.add.at(tokens, owners, counter(path).count(held))
        sizes = [len(t.encode()) for t in texts]
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), pa.array(tokens)], ["key", "n_bytes", "n_tokens"])


def count_tokens(df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    ``tokenizer`` is the path of a byte-level BPE vocabulary in the JSON format
    of the tokenizers library, which every executor can open; counts equal that
    library's, without tokens added at the ends.  A null text counts as empty.
    """
    given = df.selectExpr(f"`{key}` as key", f"`{text}` as text")
    schema = f"key {given.schema['key'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return given.mapInArrow(lambda batches: _counted(batches, tokenizer), schema)
