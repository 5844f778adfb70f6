"""Whiten embeddings by a covariance whose sums are exact.

The entries are whole numbers after scaling.  A block of vectors is cut into bits:
every dimension is shifted to start at 0, and each bit of it, over all rows, is
packed into words.  The product of two dimensions summed over the rows is then a
weighted count of the bits that their words have in common.  These counts add up
over the cluster without rounding, and the sums are centred as whole numbers before
the eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.session import checkpoint_root

# Scaled entries must stay below this, so that differences fit 64 bits.
LARGEST = 2.0**61
EXACT = pa.decimal128(38, 0)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of the products of every two columns.

    Row and column 0 of the result belong to an added column of ones, so they hold
    the number of rows and the sums.  The result consists of Python integers.
    """
    count, width = rows.shape
    low = rows.min(axis=0)
    shifted = np.zeros((width + 1, -(-count // 64) * 64), np.int64)
    shifted[0, :count] = 1
    shifted[1:, :count] = (rows - low).T
    bits = int(shifted.max()).bit_length()
    planes = np.concatenate([np.packbits(shifted >> bit & 1 > 0, axis=1) for bit in range(bits)]).view(np.uint64)
    used = planes.any(axis=1)
    planes = planes[used]
    common = np.zeros((len(planes), len(planes)), np.int64)
    for i, plane in enumerate(planes):
        common[i, i:] = common[i:, i] = np.bitwise_count(planes[i:] & plane).sum(axis=1, dtype=np.int64)
    whole = np.int64 if 2 * bits + count.bit_length() < 63 else object
    weights = np.zeros((bits, width + 1, width + 1), whole)
    for bit in range(bits):
        np.fill_diagonal(weights[bit], 1 << bit)
    weights = weights.reshape(-1, width + 1)[used]
    products = (weights.T @ common.astype(whole) @ weights).astype(object)
    back = np.eye(width + 1, dtype=np.int64).astype(object)
    back[1:, 0] = low.tolist()
    return back @ products @ back.T


def matrices(vectors: pa.ListArray, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``floor(scale * x)`` of the vectors of each length, with their places in the batch."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = np.floor(vectors.flatten().to_numpy() * scale).astype(np.int64)
    for width in np.unique(lengths):
        places = lengths == width
        yield np.flatnonzero(places), flat[np.repeat(places, lengths)].reshape(-1, width)


def _summed(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, rows in matrices(batch["vector"], scale):
            sums[rows.shape[1]] = sums.get(rows.shape[1], 0) + cross_products(rows)
    for width, products in sums.items():
        a, b = np.triu_indices(width + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(a), width, np.int32)), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)),
             pa.array([Decimal(v) for v in products[a, b]], EXACT)],
            ["width", "a", "b", "total"],
        )


def _usable(df: DataFrame, vector: str, scale: float) -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers of a size that fits."""
    entries = F.col("vector")
    fits = F.forall(entries, lambda v: F.coalesce(F.abs(v) < LARGEST / scale, F.lit(False)))
    return df.withColumn("vector", F.col(vector).cast("array<double>")).where((F.size(entries) > 0) & fits)


@dataclass(frozen=True)
class Whitening:
    """Sums of the fitted rows and the components, the one of largest variance first."""

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: list[float]
    identity_error: float
    scale: float


def whitening_of(products: np.ndarray, components: int, scale: float) -> Whitening:
    """Centre exact cross-products and take the leading eigenvectors.

    Directions without variance have no whitened value and are left out.
    """
    rows, sums = products[0, 0], products[0, 1:]
    centred = rows * products[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / (rows * rows)).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > max(variances.max(), 0.0) * len(sums) * np.finfo(float).eps]
    variances, axes = variances[order], axes[:, order].T
    scaled = axes / np.sqrt(variances)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(order))).max(initial=0.0)
    trace = float(np.trace(centred) / (rows * rows))
    return Whitening(rows, sums, axes, variances, (variances / trace if trace else variances).tolist(), float(error), scale)


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = 32, scale: float = 64.0) -> Whitening | None:
    """Fit the whitening of ``floor(scale * x)`` on all rows; None if no vector can be used.

    Vectors that are null or empty or hold a null, a non-finite or a far too large
    entry take no part, nor do vectors of another length than most.  The driver
    receives one number for every two dimensions.
    """
    checkpoint_root(df.sparkSession)
    sums = (
        _usable(df, vector, scale).select("vector")
        .mapInArrow(lambda batches: _summed(batches, scale), "width int, a int, b int, total decimal(38,0)")
        .groupBy("width", "a", "b").agg(F.sum("total").alias("total")).checkpoint()
    )
    commonest = sums.where("a = 0 and b = 0").orderBy(F.desc("total"), F.desc("width")).first()
    if commonest is None:
        return None
    products = np.zeros((commonest["width"] + 1,) * 2, object)
    for row in sums.where(F.col("width") == commonest["width"]).collect():
        products[row["a"], row["b"]] = products[row["b"], row["a"]] = int(row["total"])
    return whitening_of(products, components, scale)


def _whitened(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    turned = (model.axes / np.sqrt(model.variances)[:, None]).T
    for batch in batches:
        for places, rows in matrices(batch["vector"], model.scale):
            if rows.shape[1] != len(model.sums):
                continue
            ends = [*rows.min(axis=0).tolist(), *rows.max(axis=0).tolist()]
            reach = max(abs(model.rows * v - s) for v, s in zip(ends, [*model.sums, *model.sums]))
            small = len(model.sums) * reach * reach < 2**63
            away = model.rows * (rows if small else rows.astype(object)) - model.sums.astype(np.int64 if small else object)
            deviation = (away * away).sum(axis=1)
            whitened = (away / model.rows).astype(float) @ turned
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(places)),
                 pa.array(deviation).cast(EXACT) if small else pa.array([Decimal(v) for v in deviation], EXACT),
                 pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel()), whitened.shape[1]).cast(pa.list_(pa.float64()))],
                ["key", "deviation", "whitened"],
            )


def whiten(df: DataFrame, model: Whitening | None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` of every row whose vector can be used.

    ``whitened`` lists the components' values.  ``deviation`` is the exact squared
    distance from the mean of the fitted rows, times the square of their number.
    Repeated rows and null keys are kept as they are.
    """
    schema = f"key {df.selectExpr(f'`{key}`').schema[0].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    if model is None or not len(model.axes):
        return df.sparkSession.createDataFrame([], schema)
    given = _usable(df.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector", model.scale)
    return given.mapInArrow(lambda batches: _whitened(batches, model), schema)
