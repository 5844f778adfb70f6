"""Random shards of a table by a two-pass external shuffle.

The first pass scatters records over buckets that fit in one task's memory, by
a seeded hash of their key and text.  The second pass takes one bucket at a time,
permutes it with a Fisher-Yates shuffle and writes it.  Buckets laid end to
end are one random order of the whole table; equal stretches of that order are
the shards.  Only DataFrame functions run on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# One bucket's offset is 16 bytes, so the offsets sent to every task stay
# under about 16 MB however large the table is.
MAX_BUCKETS = 1_000_000


def write_shuffled_shards(
    df: DataFrame,
    path: str,
    key: str = "doc_id",
    text: str = "text",
    shards: int = 8,
    seed: int = 17,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write ``df`` to ``path`` in ``shards`` random shards and return them.

    The result has ``shard`` (from 0), ``slot`` (the record's place in its
    shard, gapless from 0) and ``record``, a struct of the input's columns, so
    no column name can clash.  Shard sizes differ by one row at most.  Records
    with a null key or text, and repeated rows, are kept like any others; an
    empty table gives an empty result.  Rows that share a key spread over all buckets,
    unless their texts are equal too.  ``bucket_bytes`` is the text that one
    task holds at a time; a single longer text makes a larger bucket.
    """
    total, size = df.agg(
        F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))
    ).first()
    buckets = min(MAX_BUCKETS, max(1, -(-(size + 64 * total) // bucket_bytes)))
    keyed = df.select(
        F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(buckets)).cast("int").alias("bucket"),
        F.struct(F.col(key).alias("key"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("record")).alias("item"),
    )
    in_order = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("bucket").count().select(
        "bucket", F.coalesce(F.sum("count").over(in_order), F.lit(0)).alias("offset")
    )
    # Sorting by key and by bucket makes a task that is run again, after an
    # executor is lost, draw the same permutation.
    shuffled = (
        keyed.repartition(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .sortWithinPartitions("bucket")
        .select("bucket", F.shuffle("items", F.lit(seed)).alias("items"))
    )
    place = F.col("offset") + F.col("pos")
    # Shard s holds the places from floor(s * total / shards) on.
    shard = F.expr(f"(({shards}L * (offset + pos + 1)) - 1) div {max(total, 1)}L")
    start = F.expr(f"(shard * {total}L) div {shards}L")
    placed = (
        shuffled.join(F.broadcast(offsets), "bucket")
        .select("offset", F.posexplode("items").alias("pos", "item"))
        .select(shard.cast("int").alias("shard"), place.alias("place"), "item.record")
        .select("shard", (F.col("place") - start).alias("slot"), "record")
    )
    placed.write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)
