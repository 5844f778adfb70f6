"""Every row beside the row that follows it in key order, across a whole table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOWEST = -(2**63)


def with_followers(df: DataFrame, key: str, value: str, block_bytes: int = 16 << 20) -> DataFrame:
    """Rows in key order within blocks, each block ended by its follower.

    Returns ``block``, ``follower`` (0, or 1 for the row that only follows the
    block), ``key`` and ``value``, so arranged that the row after a row with
    ``follower`` 0 is its successor in the table; the first row follows the
    last.  A null key comes first.  Blocks start at keys of the table and hold
    about ``block_bytes`` of values, however the keys are spread.
    """
    ordered = df.select(F.coalesce(F.col(key).cast("long"), F.lit(LOWEST)).alias("order"), F.col(key).alias("key"), F.col(value).alias("value"))
    size, = df.agg(F.coalesce(F.sum(F.octet_length(value) + 16), F.lit(0))).first()
    blocks = int(min(100_000, size // block_bytes + 1))
    cuts = [i / blocks for i in range(blocks)]
    inner, = ordered.agg(F.percentile_approx("order", cuts, 10 * blocks + 1000)).first()
    # Percentiles are rounded to doubles, so a large one need not be a key: each
    # block starts at the smallest key from its percentile on.
    near = np.unique(np.array(inner or [], dtype=np.int64))

    @F.pandas_udf("int")
    def stretch(order: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(near, order.to_numpy(np.int64), "right"))

    lowest = ordered.groupBy(stretch("order").alias("stretch")).agg(F.min("order").alias("start")).collect()
    starts = np.unique(np.array([r.start for r in lowest], dtype=np.int64))

    @F.pandas_udf("array<struct<block:int,follower:int>>")
    def places(order: pd.Series) -> pd.Series:
        keys = order.to_numpy(np.int64)
        block = np.searchsorted(starts, keys, "right") - 1
        opens = starts[block] == keys
        return pd.Series([
            [(int(b), 0), (int(b - 1) % len(starts), 1)] if o else [(int(b), 0)]
            for b, o in zip(block, opens, strict=True)
        ])

    return (
        ordered.withColumn("place", F.explode(places("order")))
        .select("place.*", "order", "key", "value")
        .repartition(blocks, "block")
        .sortWithinPartitions("block", "follower", "order", "value")
        .drop("order")
    )
