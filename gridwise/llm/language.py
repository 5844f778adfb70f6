"""Language of texts, word by word, with a linear-chain conditional random field.

A word's features are its spelling, its affixes and its runs of two to four
letters.  Learned weights turn them into a score per language, and
learned transitions say how often languages change between words, so the words of
a text that switches languages are labelled each in its own.  Forward-backward
gives every word's probabilities; a text's are their mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from gridwise.llm.spelling import Spellings, spell
from gridwise.llm.word_rows import WordRows, record_texts, records, text_slabs

BITS = 17
# Long texts are read in stretches, each with some words of context around it.
STRETCH, CONTEXT = 256, 16
UNKNOWN = "und"


def summed(weights: np.ndarray, words: Spellings) -> np.ndarray:
    """Sum of the weights of each word's features."""
    if not len(words.starts):
        return np.zeros((0, weights.shape[1]), weights.dtype)
    runs = weights[words.runs[:, 0]] + weights[words.runs[:, 1]] + weights[words.runs[:, 2]]
    return np.add.reduceat(runs, words.starts) + weights[words.whole]


def probabilities(scores: np.ndarray, used: np.ndarray, transitions: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Forward-backward: probability of each label at each step of many chains.

    ``scores`` is chains x steps x labels; steps where ``used`` is false are
    passed over.  The expected number of each pair of neighbouring labels is added to
    ``pairs``, if given, which needs chains without such steps.
    """
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions - transitions.max())
    chains, steps, labels = scores.shape
    before = np.empty_like(emit)
    state = np.full((chains, labels), 1 / labels, emit.dtype)
    for t in range(steps):
        new = (state if t == 0 else state @ move) * emit[:, t]
        state = np.where(used[:, t, None], new / new.sum(axis=1, keepdims=True), state)
        before[:, t] = state
    state = np.ones((chains, labels), emit.dtype)
    for t in range(steps - 1, -1, -1):
        before[:, t] *= state
        after = emit[:, t] * state
        if pairs is not None and t:
            joint = before[:, t - 1, :, None] * move * after[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        new = after @ move.T
        state = np.where(used[:, t, None], new / new.sum(axis=1, keepdims=True), state)
    return before / before.sum(axis=2, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        """Score per language of each word, and 1 in a last column if it has letters."""
        spelt = spell(words, BITS)
        return np.column_stack([summed(self.weights, spelt), spelt.lettered.astype(np.float32)])

    def label(self, table: WordRows, texts: list[str]) -> np.ndarray:
        """Mean label probabilities of the words with letters; zeros if there are none."""
        rows, sizes = table.rows(texts)
        lettered = table.values[rows, -1] > 0
        owner = np.repeat(np.arange(len(texts)), sizes)[lettered]
        rows = rows[lettered]
        total = np.zeros((len(texts), len(self.languages)))
        if not len(rows):
            return total
        sizes = np.bincount(owner, minlength=len(texts))
        first = np.cumsum(sizes) - sizes
        stretches = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(texts)), stretches)
        start = first[text] + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches))
        at = start[:, None] + np.arange(-CONTEXT, STRETCH + CONTEXT)
        used = (at >= first[text, None]) & (at < (first + sizes)[text, None])
        chance = probabilities(table.values[rows[at.clip(0, len(rows) - 1)], :-1], used, self.transitions)
        own = used & (at >= start[:, None]) & (at < start[:, None] + STRETCH)
        np.add.at(total, text, (chance * own[:, :, None]).sum(axis=1))
        return total / np.maximum(sizes, 1)[:, None]


def fit(passages: list[tuple[str, str]], steps: int = 40, chains: int = 1500, length: int = 64, seed: int = 5) -> LanguageModel:
    """Fit on (text, language) pairs, joined into chains that switch languages."""
    languages = sorted({lang for _, lang in passages})
    random = np.random.default_rng(seed)
    spellings: dict[str, int] = {}
    texts = []
    for text, lang in passages:
        # The ends of a passage may be cut words; a text without spaces has nothing else.
        words = text.split()
        words = words[1:-1] or words
        if words:
            texts.append((np.array([spellings.setdefault(w, len(spellings)) for w in words]), languages.index(lang)))
    count = len(languages)
    model = LanguageModel(languages, np.zeros((2**BITS + 1, count), np.float32), np.zeros((count, count), np.float32))
    if not texts or count < 2:
        return model
    words, gold = np.zeros((chains, length), np.int64), np.zeros((chains, length), np.int64)
    for c in range(chains):
        at = 0
        while at < length:
            text, lang = texts[random.integers(len(texts))]
            start = random.integers(len(text))
            part = text[start : start + random.integers(4, 40)][: length - at]
            words[c, at : at + len(part)], gold[c, at : at + len(part)] = part, lang
            at += len(part)
    spelt = spell(list(spellings), BITS)
    owners = spelt.owners()
    truth = np.eye(count, dtype=np.float32)[gold]
    pairs_seen = np.einsum("cti,ctj->ij", truth[:, :-1], truth[:, 1:])
    # Training starts from how often languages follow each other.
    model.transitions = np.log((pairs_seen + 1) / (pairs_seen + 1).sum(axis=1, keepdims=True)).astype(np.float32)
    used = np.ones((chains, length), bool)
    square, pair_square = np.full(model.weights.shape, 1e-8, np.float32), np.full((count, count), 1e-8, np.float32)
    for _ in range(steps):
        pairs = np.zeros((count, count), np.float32)
        off = probabilities(summed(model.weights, spelt)[words], used, model.transitions, pairs) - truth
        by_word = np.stack([np.bincount(words.ravel(), off[:, :, k].ravel(), len(spellings)) for k in range(count)], axis=1)
        slope = np.stack([np.bincount(spelt.whole, by_word[:, k], len(square)) for k in range(count)], axis=1)
        for n in range(spelt.runs.shape[1]):
            for k in range(count):
                slope[:, k] += np.bincount(spelt.runs[:, n], by_word[owners, k], len(square))
        slope[-1] = 0
        slope = (slope / chains + 1e-5 * model.weights).astype(np.float32)
        square += slope**2
        model.weights -= 0.1 * slope / np.sqrt(square)
        pair_slope = (pairs - pairs_seen) / chains + 1e-5 * model.transitions
        pair_square += pair_slope**2
        model.transitions -= 0.1 * pair_slope / np.sqrt(pair_square)
    return model


def labelled_passages(df: DataFrame, key: str, text: str, lang: str, per_language: int, characters: int) -> list[tuple[str, str]]:
    """Passages of texts with a known language, the same ones on every run."""
    draw = F.xxhash64(F.lit(3), F.col(key))
    start = F.pmod(draw, F.greatest(F.length(text) - characters, F.lit(1))) + 1
    passages = df.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), draw.alias("draw"), F.substring(F.col(text), start.cast("int"), F.lit(characters)).alias("passage")
    )
    first = Window.partitionBy("lang").orderBy("draw", "passage")
    chosen = passages.withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_language)
    return [(r.passage, r.lang) for r in chosen.orderBy("lang", "n").collect()]


def fit_languages(
    df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 500, characters: int = 800
) -> LanguageModel:
    """Fit a model on ``per_language`` passages of ``characters`` each for every language."""
    return fit(labelled_passages(df, key, text, lang, per_language, characters))


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every whole text.

    They stand beside ``record``, a struct of the columns named in ``carry``, or of
    all.  The language with the highest mean probability over the text's words
    wins, the first in code point order on a tie.  A text that is null or has no
    letter, or a model without languages, gives ``und`` and 0.
    """
    given = records(df, text, carry)
    names = [*model.languages, UNKNOWN]

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordRows(model.scores)
        for batch in batches:
            parts = [model.label(table, texts) for _, texts in text_slabs(record_texts(batch, text))]
            mean = np.concatenate(parts) if parts else np.zeros((0, len(model.languages)))
            score = mean.max(axis=1, initial=0)
            best = np.where(score > 0, mean.argmax(axis=1) if model.languages else 0, len(model.languages))
            yield pa.RecordBatch.from_arrays(
                [batch["record"], pa.array([names[b] for b in best], pa.string()), pa.array(score.clip(0, 1), pa.float64())],
                ["record", "lang_pred", "score"],
            )

    schema = StructType([given.schema["record"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return given.mapInArrow(labelled, schema)
