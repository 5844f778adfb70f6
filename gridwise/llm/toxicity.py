"""Toxicity of texts, with a bidirectional gated recurrent network.

The network reads windows of words that overlap by half, in both directions, and
pools its states by attention.  A word comes in as two kinds of evidence that the
labelled texts give: for the word itself, and for the runs of letters in it, so
that unseen forms of a toxic word count too.  A text is as toxic as its most toxic
window.  Everything is trained and run in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gridwise.llm.spelling import Spellings, spell
from gridwise.llm.word_rows import WordRows, record_texts, records, text_slabs

WINDOW, STRIDE = 32, 16
INPUTS, HIDDEN = 4, 8
# So many features that a rare run of letters hardly ever meets a toxic one.
BITS = 22
# Evidence is kept as whole numbers from -100 to 100, in units of a tenth.
UNIT, MOST = 10, 100
ROUNDS = 4
FOLDS = 4


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))


def evidence(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Signed root of the likelihood ratio that a feature depends on the label.

    ``toxic`` and ``clean`` count the texts that hold each feature.  They are held
    against the mean over all features, as one kind may have longer texts.
    """
    both = toxic + clean
    share = toxic.sum(dtype=float) / max(both.sum(dtype=float), 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(toxic > 0, toxic * np.log(toxic / (both * share)), 0) + np.where(clean > 0, clean * np.log(clean / (both * (1 - share))), 0)
    return (np.sign(toxic - both * share) * np.sqrt(2 * parts.clip(min=0)) * UNIT).clip(-MOST, MOST).astype(np.int8)


def word_inputs(table: np.ndarray, words: Spellings) -> np.ndarray:
    """Evidence of each word and the largest, smallest and mean of its runs of letters."""
    if not len(words.starts):
        return np.zeros((0, INPUTS), np.float32)
    runs = table[words.runs]
    sizes = np.diff(np.append(words.starts, len(runs)))
    return np.column_stack([
        table[words.whole],
        np.maximum.reduceat(runs.max(axis=1), words.starts),
        np.minimum.reduceat(runs.min(axis=1), words.starts),
        np.add.reduceat(runs.sum(axis=1, dtype=np.int64), words.starts) / (3 * sizes),
    ]).astype(np.float32) * np.float32(2 / MOST)


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts of ``sizes`` words laid end to end.

    Returns each window's text and its word places, -1 past the text's end; every
    text has one window at least.
    """
    count = np.maximum(1, -(-(sizes - STRIDE) // STRIDE))
    text = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    place = STRIDE * number[:, None] + np.arange(WINDOW)
    first = np.cumsum(sizes) - sizes
    return text, np.where(place < sizes[text, None], place + first[text, None], -1)


class Network:
    """Two gated recurrent layers, one per direction, attention and a logistic output."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        shape = {
            "in": (2, INPUTS, 3 * HIDDEN), "gates": (2, HIDDEN, 2 * HIDDEN), "state": (2, HIDDEN, HIDDEN), "bias": (2, 1, 3 * HIDDEN),
            "look": (2 * HIDDEN,), "out": (2 * HIDDEN,), "offset": (1,),
        }
        self.weights = {k: (random.normal(0, 0.3, s) if k not in ("bias", "offset") else np.zeros(s)).astype(np.float32) for k, s in shape.items()}

    def run(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Probability that each window (steps x windows x inputs) is toxic.

        ``keep`` takes what learning needs.
        """
        w, steps = self.weights, len(x)
        states = np.zeros((steps, x.shape[1], 2 * HIDDEN), np.float32)
        trace = [[], []]
        for d in range(2):
            h = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t in range(steps)[:: 1 - 2 * d]:
                given = x[t] @ w["in"][d] + w["bias"][d]
                gates = sigmoid(given[:, : 2 * HIDDEN] + h @ w["gates"][d])
                update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                inner = h @ w["state"][d]
                new = np.tanh(given[:, 2 * HIDDEN :] + reset * inner)
                if keep is not None:
                    trace[d].append((t, h, gates, inner, new))
                h = new + update * (h - new)
                states[t, :, d * HIDDEN : (d + 1) * HIDDEN] = h
        look = states @ w["look"]
        look = np.exp(look - look.max(axis=0))
        look /= look.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", look, states)
        if keep is not None:
            keep += [trace, states, look, pooled]
        return sigmoid(pooled @ w["out"] + w["offset"])

    def slopes(self, x: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy, back through time."""
        kept: list = []
        w, off = self.weights, (self.run(x, kept) - truth) / len(truth)
        trace, states, look, pooled = kept
        g = {k: np.zeros_like(v) for k, v in w.items()}
        g["out"], g["offset"][:] = off @ pooled, off.sum()
        d_pooled = off[:, None] * w["out"]
        d_look = look * (np.einsum("tnh,nh->tn", states, d_pooled) - (pooled * d_pooled).sum(axis=1))
        g["look"] = np.einsum("tn,tnh->h", d_look, states)
        d_states = look[:, :, None] * d_pooled + d_look[:, :, None] * w["look"]
        for d in range(2):
            carried = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, gates, inner, new in reversed(trace[d]):
                update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                d_h = carried + d_states[t, :, d * HIDDEN : (d + 1) * HIDDEN]
                d_new = d_h * (1 - update) * (1 - new**2)
                d_gates = np.concatenate([d_h * (h - new), d_new * inner], axis=1) * gates * (1 - gates)
                d_inner = d_new * reset
                d_given = np.concatenate([d_gates, d_new], axis=1)
                g["in"][d] += x[t].T @ d_given
                g["bias"][d] += d_given.sum(axis=0)
                g["gates"][d] += h.T @ d_gates
                g["state"][d] += h.T @ d_inner
                carried = d_h * update + d_gates @ w["gates"][d].T + d_inner @ w["state"][d].T
        return g

    def learn(self, x: np.ndarray, truth: np.ndarray, steps: int = 120, batch: int = 256, seed: int = 11) -> None:
        """Adam on balanced batches of windows."""
        random = np.random.default_rng(seed)
        kinds = [np.flatnonzero(truth == k) for k in (0, 1)]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for n in range(1, steps + 1):
            chosen = np.concatenate([random.choice(k, batch // 2) for k in kinds])
            for k, slope in self.slopes(x[:, chosen], truth[chosen]).items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                self.weights[k] -= 0.02 * (mean[k] / (1 - 0.9**n)) / (np.sqrt(square[k] / (1 - 0.99**n)) + 1e-8)


    def settle(self, scores: np.ndarray, truth: np.ndarray, threshold: float = 0.7) -> None:
        """Shift the output so that ``threshold`` parts the two kinds of texts best.

        A clean text above it weighs twice a toxic one below it.
        """
        order = np.argsort(scores, kind="stable")
        odds = np.log(scores[order].clip(1e-12, 1 - 1e-7)) - np.log1p(-scores[order].clip(1e-12, 1 - 1e-7))
        wrong = np.cumsum(truth[order]) + 2 * ((truth == 0).sum() - np.cumsum(truth[order] == 0))
        best = np.flatnonzero(wrong[:-1] == wrong[:-1].min())
        best = best[len(best) // 2]
        self.weights["offset"] += np.float32(np.log(threshold / (1 - threshold)) - (odds[best] + odds[best + 1]) / 2)


@dataclass
class ToxicityModel:
    table: np.ndarray
    network: Network | None

    def inputs(self, words: list[str]) -> np.ndarray:
        return word_inputs(self.table, spell(words, BITS))

    def scores(self, words: WordRows, texts: list[str]) -> np.ndarray:
        """Probability of each text's most toxic window."""
        if self.network is None:
            return np.zeros(len(texts))
        rows, sizes = words.rows(texts)
        text, place = windows(sizes)
        values = np.concatenate([words.values, np.zeros((1, INPUTS), np.float32)])
        rows = np.append(rows, len(values) - 1)
        best = np.zeros(len(texts))
        for at in range(0, len(text), 8192):
            part = slice(at, at + 8192)
            np.maximum.at(best, text[part], self.network.run(values[rows[place[part]].T]))
        return best


def fit(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit on whole texts with their labels (0 or 1).

    The network learns on evidence from other texts than the one it reads, so that
    it sees it as it will be for new texts.  Of a text it learns the window with most
    evidence, as a toxic text is mostly harmless words, and in later rounds the one
    that it finds most toxic so far.  Without texts of both
    kinds, every score is 0.
    """
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(2**BITS + 1, np.int8), None)
    spellings: dict[str, int] = {}
    rows = [np.array([spellings.setdefault(w, len(spellings)) for w in t.split()], np.int64) for t in texts]
    spelt = spell(list(spellings), BITS)
    ends = np.append(spelt.starts[1:], len(spelt.runs))
    fold = np.zeros(len(texts), np.int64)
    for kind in (0, 1):
        own = np.flatnonzero(toxic == kind)
        fold[own] = np.arange(len(own)) % FOLDS
    held = np.zeros((FOLDS, 2, 2**BITS + 1), np.int16)
    for text, part, kind in zip(rows, fold, toxic, strict=True):
        words = np.unique(text)
        if len(words):
            runs = np.concatenate([spelt.runs[a:b].ravel() for a, b in zip(spelt.starts[words], ends[words], strict=True)])
            held[part, kind, np.unique(np.concatenate([runs, spelt.whole[words]]))] += 1
    held[:, :, -1] = 0
    seen, owner = [], []
    every = held.sum(axis=0, dtype=np.float32)
    for part in range(FOLDS):
        others = every - held[part]
        values = word_inputs(evidence(others[1], others[0]), spelt)
        values = np.concatenate([values, np.zeros((1, INPUTS), np.float32)])
        own = np.flatnonzero(fold == part)
        if not len(own):
            continue
        text, place = windows(np.array([len(rows[i]) for i in own]))
        seen.append(values[np.append(np.concatenate([rows[i] for i in own]), len(values) - 1)[place]])
        owner.append(own[text])
    seen, owner = np.concatenate(seen).transpose(1, 0, 2), np.concatenate(owner)
    network, chosen = Network(), np.zeros(0, np.int64)
    strength = np.maximum(seen[:, :, 0], seen[:, :, 1]).max(axis=0)
    for _ in range(ROUNDS):
        order = np.lexsort((strength, owner))
        last = np.append(owner[order][1:] != owner[order][:-1], True)
        chosen = np.concatenate([chosen, order[last]])
        network.learn(seen[:, chosen], toxic[owner[chosen]])
        strength = np.concatenate([network.run(seen[:, a : a + 8192]) for a in range(0, seen.shape[1], 8192)])
    highest = np.zeros(len(texts))
    np.maximum.at(highest, owner, strength)
    network.settle(highest, toxic)
    return ToxicityModel(evidence(every[1], every[0]), network)


def fit_toxicity(
    df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    toxic_texts: int = 1000, clean_texts: int = 2500, characters: int = 20_000,
) -> ToxicityModel:
    """Fit on a bounded sample of labelled texts.

    Takes up to ``toxic_texts`` and ``clean_texts`` labelled rows, the same ones on
    every run, and of these the texts of at most ``characters``.  Scoring reads
    texts of any length.
    """
    draw = F.xxhash64(F.lit(13), F.col(key))
    of_kind = lambda kind, n: labels.where(F.col(label) == kind).select(F.col(key).alias("key"), F.lit(kind).alias("kind")).orderBy(draw).limit(n)
    chosen = of_kind(1, toxic_texts).union(of_kind(0, clean_texts))
    short = df.where(F.length(text) <= characters).select(F.col(key).alias("key"), F.col(text).alias("text"))
    # The sample's size is bounded by the two parameters.
    rows = short.join(F.broadcast(chosen), "key").orderBy("key", "text").collect()
    return fit([r.text for r in rows], np.array([r.kind for r in rows], np.int64))


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``score`` (0 to 1, higher for likelier toxic) of every whole text.

    It stands beside ``record``, a struct of the columns named in ``carry``, or of
    all.  A null text counts as empty.
    """
    given = records(df, text, carry)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordRows(model.inputs)
        for batch in batches:
            found = [np.zeros(0), *(model.scores(words, texts) for _, texts in text_slabs(record_texts(batch, text)))]
            yield pa.RecordBatch.from_arrays([batch["record"], pa.array(np.concatenate(found), pa.float64())], ["record", "score"])

    return given.mapInArrow(scored, StructType([given.schema["record"], StructField("score", DoubleType())]))
