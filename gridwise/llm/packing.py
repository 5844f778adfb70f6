"""Pack tokenized documents into as few fixed-length sequences as possible.

Bulk-synchronous best fit: documents and the gaps that sequences still have are
sorted by size over the cluster, and each range of sizes is swept from large to
small, every document taking the smallest gap that holds it.  Of documents that
want the same gap the first in rank gets it and the others take the next.  The
gaps shrink and the sweep repeats.  When sweeps place little more, documents and
gaps of all sizes are dealt out evenly and every share is packed to the end.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.llm.token_counts import byte_symbols
from gridwise.llm.word_rows import text_slabs

# How byte-level vocabularies split texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENT, GAP, PLACED = range(3)
STATE = "kind int, row long, size int, sequence_id long, offset int"
# Rows that one task sweeps or packs at a time.
AT_ONCE = 50_000


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a tokenizers JSON file."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    signs = byte_symbols()
    ranks = {bytes(signs[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def _pieces(
    batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int, keep_ids: bool
) -> Iterator[pa.RecordBatch]:
    encoding = encoder(path)
    for batch, (first, texts) in ((b, slab) for b in batches for slab in text_slabs(b["text"])):
        owner, piece, starts, lengths, checks, kept = [], [], [], [], [], []
        for i, text in enumerate(texts, first):
            ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), end_id).astype("<u4")
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            for n, (start, end) in enumerate(zip(cuts, cuts[1:])):
                owner.append(i)
                piece.append(n)
                starts.append(start)
                lengths.append(end - start)
                checks.append(zlib.crc32(ids[start:end]))
            if keep_ids:
                kept.append(ids.astype(np.int32))
        columns = {
            "key": batch["key"].take(pa.array(owner, pa.int64())), "piece": pa.array(piece, pa.int32()),
            "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(checks, pa.int64()),
        }
        if keep_ids:
            # The pieces of a text lie end to end.
            columns["ids"] = pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), np.concatenate(kept))
        yield pa.RecordBatch.from_pydict(columns)


def cut_pieces(
    df: DataFrame, key: str, text: str, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = False
) -> DataFrame:
    """Tokenize every text, add ``end_id`` and cut it into pieces that fit a sequence.

    Only the first piece of a text may be shorter than ``capacity``.
    """
    given = df.selectExpr(f"`{key}` as key", f"`{text}` as text")
    kind = given.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return given.mapInArrow(lambda b: _pieces(b, tokenizer, end_id, capacity, keep_ids), schema)


def _by_size(frames: Iterator[pd.DataFrame]) -> tuple[list, list]:
    """Documents (size, row) and gaps (size, sequence), largest first."""
    whole = pd.concat([_state([], [], []), *frames]).sort_values(["size", "row"], ascending=[False, True])
    split = [whole[whole.kind == k] for k in (DOCUMENT, GAP)]
    return [list(zip(x["size"].tolist(), x.row.tolist())) for x in split]


def _state(placed: list, documents: list, gaps: list) -> pd.DataFrame:
    rows = [(PLACED, row, size, sequence, offset) for row, size, sequence, offset in placed]
    rows += [(DOCUMENT, row, size, row, 0) for size, row in documents]
    rows += [(GAP, sequence, size, sequence, 0) for size, sequence in gaps]
    return pd.DataFrame(rows, columns=["kind", "row", "size", "sequence_id", "offset"], dtype="int64")


def sweep(documents: list, gaps: list, capacity: int) -> tuple[list, list, list]:
    """Give every document the smallest gap that holds it, one document per gap.

    Both lists run from large to small.  Returns what was placed, the documents
    left and the gaps left.
    """
    placed, waiting, left, fitting, n = [], [], [], [], 0
    for size, row in documents:
        while n < len(gaps) and gaps[n][0] >= size:
            fitting.append(gaps[n])
            n += 1
        if not fitting:
            waiting.append((size, row))
            continue
        gap, sequence = fitting.pop()
        placed.append((row, size, sequence, capacity - gap))
        if gap > size:
            left.append((gap - size, sequence))
    return placed, waiting, left + fitting + gaps[n:]


def pack(documents: list, gaps: list, capacity: int) -> list:
    """Best fit from large to small; a document that fits no gap opens a sequence."""
    held: dict[int, list] = {}
    sizes = 0  # bit g is set while there is a gap of size g
    for gap, sequence in gaps:
        held.setdefault(gap, []).append(sequence)
        sizes |= 1 << gap
    placed = []
    for size, row in documents:
        larger = sizes >> size
        if larger:
            gap = size + (larger & -larger).bit_length() - 1
            sequence = held[gap].pop()
            if not held[gap]:
                sizes ^= 1 << gap
        else:
            gap, sequence = capacity, row
        placed.append((row, size, sequence, capacity - gap))
        if gap > size:
            held.setdefault(gap - size, []).append(sequence)
            sizes |= 1 << (gap - size)
    return placed


def pack_documents(
    df: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
    end_id: int = 2, capacity: int = 1024, sweeps: int = 4, keep_ids: bool = False,
) -> DataFrame:
    """Pack all texts into as few sequences of at most ``capacity`` tokens as it can.

    Returns one row per piece: ``key``, ``piece`` (from 0), ``start`` (the text's
    tokens before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset``, its place in the sequence.  With
    ``keep_ids`` the ids themselves come too, as ``ids``.
    A null or empty text is its end token alone.  Repeated rows are packed as
    often as they come.  ``tokenizer`` is a JSON vocabulary of the tokenizers
    library that every executor can open.
    """
    pieces = cut_pieces(df, key, text, tokenizer, end_id, capacity, keep_ids).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # Pieces above half the capacity can't share a sequence: each opens its own.
    large = F.col("length") * 2 > capacity
    state = pieces.where(F.col("length") < capacity).select(
        F.when(large, GAP).otherwise(DOCUMENT).cast("int").alias("kind"), "row",
        F.when(large, capacity - F.col("length")).otherwise(F.col("length")).cast("int").alias("size"),
        F.col("row").alias("sequence_id"), F.lit(0).alias("offset"),
    )

    def swept(frames):
        documents, gaps = _by_size(frames)
        yield _state(*sweep(documents, gaps, capacity))

    def packed(frames):
        documents, gaps = _by_size(frames)
        yield _state(pack(documents, gaps, capacity), [], [])

    done = []
    for _ in range(sweeps):
        rows, = state.agg(F.count("*")).first()
        state = (
            state.repartitionByRange(max(1, -(-rows // AT_ONCE)), "size", F.xxhash64("row"))
            .mapInPandas(swept, STATE).checkpoint()
        )
        done.append(state.where(F.col("kind") == PLACED))
        state = state.where(F.col("kind") != PLACED)
        placed, = done[-1].agg(F.count("*")).first()
        if placed * 20 <= rows:
            break
    rows, = state.agg(F.count("*")).first()
    done.append(state.repartition(max(1, -(-rows // AT_ONCE)), "row").mapInPandas(packed, STATE))
    places = done[0]
    for more in done[1:]:
        places = places.union(more)
    return pieces.join(places.select("row", "sequence_id", "offset"), "row", "left").select(
        "key", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids,
        F.coalesce("sequence_id", "row").alias("sequence_id"), F.coalesce("offset", F.lit(0)).cast("long").alias("offset"),
    )
