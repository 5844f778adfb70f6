"""Align the tokens of two tokenizers where they end at the same byte.

All documents of a batch are merged in lockstep.  Each has a pointer into its tokens
of either kind; in every step the pointer whose token ends first moves on, for all
documents at once.  Where both tokens end together they are linked and the document is
cut into groups.  Finished documents leave the batch.  Long documents enter as several
stretches, since a merge can start at any byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.llm.packing import encoder
from gridwise.llm.word_rows import text_slabs
from gridwise.session import new_job_dir

# Tokens of the first kind that one pointer passes.
STRETCH = 256
# Characters aligned together.
TEXT_AT_ONCE = 1 << 19
COMMA, BAR, SEMICOLON = b",|;"


@cache
def pieces_of(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A sentencepiece model and the bytes of its pieces; control pieces have none."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = [
        b"" if model.is_control(i) or model.is_unknown(i)
        else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
        else model.id_to_piece(i).replace("▁", " ").encode()
        for i in ids
    ]
    return model, pieces


@cache
def byte_lengths(path: str) -> np.ndarray:
    """Bytes of every token of a byte-level vocabulary, by id."""
    encoding = encoder(path)
    lengths = np.zeros(encoding.n_vocab, np.int64)
    for token in encoding.token_byte_values():
        lengths[encoding.encode_single_token(token)] = len(token)
    return lengths


@cache
def numerals(size: int) -> np.ndarray:
    """The decimal digits of all numbers below ``size``, zero bytes after them."""
    words = np.array([str(i) for i in range(size)], "S")
    return words.view(np.uint8).reshape(size, -1)


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in both lists where tokens end together, in order.

    The lists hold the end offsets of the documents' tokens one after another;
    ``firsts`` are the places in ``a_ends`` where documents start.
    """
    sizes = np.diff(np.append(firsts, len(a_ends)))
    parts = -(-sizes // STRETCH)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    a = np.repeat(firsts, parts) + STRETCH * nth
    stop = np.append(a[1:], len(a_ends))
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), "right")
    found_a, found_b = [a[:0]], [b[:0]]
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        level = a_end == b_end
        found_a.append(a[level])
        found_b.append(b[level])
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


def group_text(
    a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, a_size: int, b_size: int
) -> tuple[bytes, np.ndarray]:
    """All groups as text ``a1,a2|b1;a3|b2,b3;`` and where each group's text ends.

    The cuts are the places of the groups' last tokens; ids are below the sizes.
    """
    width = len(str(max(a_size, b_size)))
    signs = np.zeros((len(a_ids) + len(b_ids), width + 1), np.uint8)
    a_before, b_before = np.append(0, a_cuts[:-1] + 1), np.append(0, b_cuts[:-1] + 1)
    a_at = np.arange(len(a_ids)) + np.repeat(b_before, a_cuts + 1 - a_before)
    b_at = np.arange(len(b_ids)) + np.repeat(a_cuts + 1, b_cuts + 1 - b_before)
    for at, ids, size, cuts, sign in ((a_at, a_ids, a_size, a_cuts, BAR), (b_at, b_ids, b_size, b_cuts, SEMICOLON)):
        digits = numerals(size)
        signs[at, : digits.shape[1]] = digits[ids]
        signs[at, width] = COMMA
        signs[at[cuts], width] = sign
    lengths = np.count_nonzero(signs, axis=1).cumsum()
    return signs[signs != 0].tobytes(), lengths[b_at[b_cuts]]


def align(texts: list[str], a_path: str, b_path: str) -> list[pa.Array]:
    """Token counts, hashes of groups, cuts and links of a list of texts."""
    encoding, (model, pieces) = encoder(a_path), pieces_of(b_path)
    a_lists, b_lists = [], []
    for text, b in zip(texts, model.encode(texts, num_threads=1)):
        whole = f" {text}".encode() if text else b""
        a = encoding.encode_ordinary(f" {text}") if text else []
        same = b"".join(map(pieces.__getitem__, b)) == whole == encoding.decode_bytes(a)
        a_lists.append(a if same else [])
        b_lists.append(b if same else [])
    a_sizes, b_sizes = (np.fromiter(map(len, lists), np.int64, len(lists)) for lists in (a_lists, b_lists))
    a_ids, b_ids = (np.fromiter(chain.from_iterable(lists), np.int64) for lists in (a_lists, b_lists))
    a_ends = np.cumsum(byte_lengths(a_path)[a_ids])
    b_ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))[b_ids])
    after = np.cumsum(a_sizes)
    a_cuts, b_cuts = common_ends(a_ends, b_ends, (after - a_sizes)[a_sizes > 0])
    groups, group_ends = group_text(a_ids, b_ids, a_cuts, b_cuts, encoding.n_vocab, len(pieces))

    # Of every text, the groups and bytes before its end.
    cuts = np.append(0, np.searchsorted(a_cuts, after)).astype(np.int32)
    text_ends, byte_ends = np.append(0, group_ends)[cuts], np.append(0, a_ends)[np.append(0, after)]
    hashes = [
        hashlib.sha256(groups[start : end - 1]).hexdigest() if end > start else ""
        for start, end in zip(text_ends, text_ends[1:])
    ]
    offsets = a_ends[a_cuts] - np.repeat(byte_ends[:-1], np.diff(cuts))
    links = a_ids[a_cuts] << 32 | b_ids[b_cuts]
    return [
        pa.array(a_sizes), pa.array(b_sizes), pa.array(hashes, pa.string()),
        pa.ListArray.from_arrays(pa.array(cuts), pa.array(offsets)), pa.ListArray.from_arrays(pa.array(cuts), pa.array(links)),
    ]


def _aligned(batches: Iterator[pa.RecordBatch], a_path: str, b_path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in text_slabs(batch["text"], TEXT_AT_ONCE):
            columns = [batch["key"].slice(start, len(texts)), *align(texts, a_path, b_path)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_a", "n_b", "groups_sha256", "cuts", "links"])


def align_tokens(df: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align two tokenizers' tokens of every text, a space put before it.

    ``a_path`` is a byte-level BPE vocabulary in the JSON format of the tokenizers
    library and ``b_path`` a sentencepiece model that adds the space itself; every
    executor must be able to open them.  Strings of special tokens are plain text.
    Returns ``key``, the numbers of tokens ``n_a`` and ``n_b``, ``cuts`` (the byte
    offsets where tokens of both end), ``links`` (the two ids that end at each cut, the
    first times 2^32 plus the second) and ``groups_sha256``, the hash of the groups
    between the cuts as text ``a1,a2|b1;a3|b2,b3``.  Texts that are null or empty, or
    that a tokenizer changes, have no tokens and an empty hash.
    """
    given = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = given.schema["key"].dataType.simpleString()
    return given.mapInArrow(
        lambda batches: _aligned(batches, a_path, b_path),
        f"key {kind}, n_a long, n_b long, groups_sha256 string, cuts array<long>, links array<long>",
    )


def _weighed(batches: Iterator[pa.RecordBatch], links: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    b_ids = links & 0xFFFFFFFF
    highest = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b_ids, counts)
    best = counts == highest[b_ids]
    for batch in batches:
        at = np.searchsorted(links, batch["links"].flatten().to_numpy())
        ends = batch["links"].offsets.to_numpy() - batch["links"].offsets[0].as_py()
        sums = [np.diff(np.append(0, np.cumsum(values[at], dtype=np.int64))[ends]) for values in (best, counts)]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("key", "n_a", "n_b", "groups_sha256")), pa.array(np.diff(ends).astype(np.int64)), *map(pa.array, sums)],
            ["key", "n_a", "n_b", "groups_sha256", "n_links", "n_best", "count_sum"],
        )


def link_statistics(df: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Say of every text how common its links are in the whole corpus.

    Adds to the counts and hash of :func:`align_tokens` the number of links, of links
    that are their second id's commonest (``n_best``, ties included), and the sum over
    the links of how often the corpus holds them (``count_sum``).

    Of two linked tokens the shorter ends the longer, so there are no more different
    links than both vocabularies have bytes.  That small table goes to every task.
    """
    path = new_job_dir(df.sparkSession, "aligned_tokens")
    align_tokens(df, a_path, b_path, key, text).drop("cuts").write.parquet(path)
    aligned = df.sparkSession.read.parquet(path)
    kinds = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toArrow().sort_by("link")
    links, counts = (kinds[c].to_numpy() for c in ("link", "count"))
    schema = f"key {aligned.schema['key'].dataType.simpleString()}, n_a long, n_b long, groups_sha256 string, n_links long, n_best long, count_sum long"
    return aligned.mapInArrow(lambda batches: _weighed(batches, links, counts), schema)
