"""Near-duplicate texts by min-max hashing, confirmed on their whole shingle sets.

Every permutation of the shingles gives two signature values, its minimum and
its maximum, so half as many hashes are evaluated.  Three values make a band, and
texts that agree in a band are candidates.  In a band's group every text is first
compared with one leader, the text that meets most others over all bands, which
joins most copies at the cost of one comparison each.  Texts of a group that are
still in different components are then compared with each other, so no link
between candidates is missed.  Texts with equal sets count as one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.operators.components import component_labels
from gridwise.llm.shingles import STEP, mixed, shingle_set

PERMUTATIONS = 32
IN_BAND = 3
BANDS = 2 * PERMUTATIONS // IN_BAND
FACTORS = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64) * STEP) | np.uint64(1)
AT_ONCE = 4096
# Shingles of a block of texts that are compared in one go, and how many a text
# counts for on top of its own.
BLOCK = 1 << 18
PER_TEXT = 64


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum and maximum of the shingles under every permutation, side by side."""
    low, high = np.full(PERMUTATIONS, 2**64 - 1, np.uint64), np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(shingles), AT_ONCE):
        permuted = np.multiply.outer(FACTORS, shingles[start : start + AT_ONCE])
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    return np.stack([low, high], axis=1).ravel()


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per signature and band."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), 1))
    for i in range(IN_BAND):
        keys = mixed(keys * STEP + signatures[:, i : BANDS * IN_BAND : IN_BAND])
    return keys


def _signed(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, signatures = [], [], []
        for text in batch["text"]:
            found = shingle_set(text.as_py(), words)
            sizes.append(len(found))
            sums.append((found.sum(dtype=np.uint64), mixed(found ^ STEP).sum(dtype=np.uint64)))
            signatures.append(min_max_signature(found))
        if not sizes:
            continue
        first, second = np.array(sums, np.uint64).view(np.int64).T
        keys = band_keys(np.array(signatures)).view(np.int64)
        offsets = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(sizes, pa.int64()), pa.array(first), pa.array(second), pa.ListArray.from_arrays(offsets, keys.ravel())],
            ["id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t.as_py(), words).tobytes() for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.binary())], ["id", "shingles"])


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch["x"], batch["y"], strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.concatenate([x, y])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def led_groups(texts: DataFrame) -> DataFrame:
    """Every text of a band's group beside the group's ``leader``, itself left out.

    ``texts`` holds ``id``, ``n_shingles`` and the band keys ``bands``.
    """
    members = texts.select("id", "n_shingles", F.explode("bands").alias("band"))
    groups = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    met = members.join(groups, "band").checkpoint()
    meets = met.groupBy("id").agg(F.sum("size").alias("meets"))
    ranked = met.join(meets, "id").select("band", "id", F.struct("meets", F.negative("id").alias("id")).alias("standing"))
    leaders = ranked.groupBy("band").agg((-F.max("standing")["id"]).alias("leader"))
    return met.drop("size").join(leaders, "band").where("id != leader")


def open_cells(led: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts that share a band but no component, dealt so that each two meet in a cell.

    Returns ``band``, ``cell``, ``id`` and ``component``.  A large group is cut into
    blocks, and a cell holds two of them.  Texts of the group's largest component
    need not meet each other, so their blocks only meet those of other texts.
    """
    members = (
        led.join(labels.withColumnRenamed("node", "id"), "id", "left")
        .select("band", "id", F.coalesce("component", "id").alias("component"), (F.col("n_shingles") + PER_TEXT).alias("weight"))
    )
    parts = members.groupBy("band", "component").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("texts"), F.bit_xor(F.xxhash64("id")).alias("mark")
    )
    groups = (
        parts.groupBy("band").agg(
            F.max(F.struct("weight", "component")).alias("main"), F.sum("weight").alias("all"),
            F.count("*").alias("parts"), F.sum("texts").alias("texts"), F.bit_xor("mark").alias("mark"),
        )
        # Bands that bring the same texts together need one comparison.
        .where("parts > 1").groupBy("texts", "mark", "all", "main").agg(F.min("band").alias("band"))
    )
    whole = F.col("all") <= BLOCK
    groups = groups.select(
        "band", F.col("main.component").alias("main"),
        F.when(whole, 0).otherwise(F.ceil(F.col("main.weight") / BLOCK)).alias("heads"),
        F.when(whole, 1).otherwise(F.ceil((F.col("all") - F.col("main.weight")) / BLOCK)).alias("others"),
    )
    is_head = (F.col("component") == F.col("main")) & (F.col("heads") > 0)
    salt = F.xxhash64("id", F.lit(1))
    block = F.when(is_head, F.pmod(salt, F.greatest("heads", F.lit(1)))).otherwise(F.col("heads") + F.pmod(salt, "others"))
    blocks = F.col("heads") + F.col("others")
    partner = F.explode(F.sequence(F.when(is_head, F.col("heads")).otherwise(F.lit(0)), blocks - 1))
    return (
        members.join(groups, "band").select("band", "id", "component", blocks.alias("blocks"), block.alias("block"), partner.alias("partner"))
        .where("block != partner or blocks = 1")
        .select("band", (F.least("block", "partner") * F.col("blocks") + F.greatest("block", "partner")).alias("cell"), "id", "component")
    )


def linked_components(component: np.ndarray, sets: list[np.ndarray], percent: int) -> set[tuple[int, int]]:
    """Pairs of components with a link between a text of one and a text of the other."""
    _, part, texts = np.unique(component, return_inverse=True, return_counts=True)
    # The largest component first: only the texts after it look back at others.
    order = np.lexsort((part, -texts[part]))
    component, sets = component[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own, found, before = np.zeros(len(distinct), bool), set(), 0
    for i in range(1, len(sets)):
        if component[i] != component[i - 1]:
            before = i
        if not before:
            continue
        mine = codes[starts[i] : starts[i] + sizes[i]]
        own[mine] = True
        shared = np.add.reduceat(own[codes[: starts[before]]], starts[:before], dtype=np.int64)
        own[mine] = False
        linked = 100 * shared >= percent * (sizes[:before] + sizes[i] - shared)
        found.update((int(c), int(component[i])) for c in np.unique(component[:before][linked]))
    return found


def _linked(cell: pa.Table, percent: int) -> pa.Table:
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in cell["shingles"]]
    found = sorted(linked_components(cell["component"].to_numpy(), sets, percent))
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """Group texts whose shingle sets overlap by ``percent`` of their union or more.

    Returns ``id``, ``n_shingles`` (size of the text's set), ``component_id`` (the
    smallest id that links reach, the text's own included) and ``kept``, true for
    that smallest id.  Every link is confirmed on whole sets.  Null texts and
    texts without words are linked with nothing; a text with fewer than ``words``
    words is a single shingle.  Ids are integers; rows that repeat an id share
    its group, and a row without id is kept alone.
    """
    given = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = given.mapInArrow(
        lambda b: _signed(b, words), "id long, n_shingles long, set_a long, set_b long, bands array<long>"
    ).checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    sets = (
        signed.where("n_shingles > 0 and id is not null").groupBy(*same_set)
        .agg(F.min_by("bands", "id").alias("bands"), F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    )
    led = led_groups(sets).checkpoint()
    pairs = led.select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct().checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    shingles = given.join(wanted, "id", "left_semi").mapInArrow(lambda b: _sets(b, words), "id long, shingles binary").checkpoint()
    links = (
        pairs.join(shingles.toDF("a", "x"), "a").join(shingles.toDF("b", "y"), "b")
        .mapInArrow(lambda b: _confirmed(b, percent), "a long, b long")
    )
    labels = component_labels(links)
    bridges = (
        open_cells(led, labels).join(shingles, "id").groupBy("band", "cell")
        .applyInArrow(lambda cell: _linked(cell, percent), "a long, b long").distinct().checkpoint()
    )
    if not bridges.isEmpty():
        labels = component_labels(bridges.union(labels))
    # Only sets with copies or links change the group of a text.
    grouped = (
        sets.join(labels.withColumnRenamed("node", "id"), "id", "left")
        .where("copies > 1 or component is not null")
        .select(*same_set, F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "id")
    return signed.drop("bands").join(grouped, same_set, "left").select(
        "id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
