"""Texts in small runs, and numbers for their words, looked up once per distinct word.

An executor runs a Python worker for every core, and a worker keeps much of the most
memory it ever took.  So texts are sent to it once and read a few at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 100_000


class WordRows(dict):
    """Maps a word to its row in ``values``; ``describe`` makes the rows of new words.

    The table is emptied when a new batch finds more than ``MAX_WORDS`` in it.
    """

    def __init__(self, describe: Callable[[list[str]], np.ndarray]):
        self.describe = describe
        self.new: list[str] = []
        self.values = describe([])

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.new.append(word)
        return row

    def rows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Row of every word of all texts one after another, and words per text."""
        if len(self) > MAX_WORDS:
            self.clear()
            self.values = self.values[:0]
        found = [np.fromiter(map(self.__getitem__, words), np.int32, len(words)) for words in map(str.split, texts)]
        if self.new:
            self.values = np.concatenate([self.values, self.describe(self.new)])
            self.new = []
        sizes = np.array([len(f) for f in found], np.int64)
        return np.concatenate([np.zeros(0, np.int32), *found]), sizes


def records(df: DataFrame, text: str, carry: list[str] | None = None) -> DataFrame:
    """``record``, a struct of the columns named in ``carry`` or of all.

    ``text`` stands beside it only if the record lacks it.
    """
    names = carry or df.columns
    record = F.struct(*[F.col(f"`{c}`") for c in names]).alias("record")
    return df.select(record) if text in names else df.select(record, F.col(text).alias("text"))


def record_texts(batch: pa.RecordBatch, text: str) -> pa.Array:
    """The texts of a batch of :func:`records`."""
    return batch["text"] if "text" in batch.schema.names else batch["record"].field(text)


def text_slabs(column: pa.Array, at_once: int = 1 << 20):
    """Runs of an Arrow column's texts with about ``at_once`` characters: (start, texts)."""
    start, texts, held = 0, [], 0
    for i, text in enumerate(column):
        texts.append(text.as_py() or "")
        held += len(texts[-1])
        if held >= at_once:
            yield start, texts
            start, texts, held = i + 1, [], 0
    if texts:
        yield start, texts
