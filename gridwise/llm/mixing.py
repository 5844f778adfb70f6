"""Mix the sources of a corpus to target weights, counted in words.

Every row gets a hash-random key.  Within a source the keys are cut into equal
ranges whose word counts are summed, so the sums before each range are known
without sorting the source.  A source's budget ends in one range; only that
range is sorted, and the budget is cut at the exact word.  Budgets above a
source's size repeat the whole source first.  Only DataFrame functions run on
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridwise.session import BROADCAST_MAX_ROWS, has_at_most

WORD = r"[^\x20\x09-\x0D]+"
UP_TO_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    totals: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` to ``totals`` (source, source_size).

    Sources in code point order, null last, take the weights in turn and split
    ``share`` times all sizes by weight.  A target stops at ``max_epochs``
    times its source's size; what is above is split among the others by
    weight, until no target is above.  The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weighed = totals.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    ).withColumn("cap", cap)
    # Sources reach their limit in order of limit per weight.  The level at
    # which the rest share what remains is highest where the sharing settles.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    to_share = F.sum("source_size").over(everything) * F.lit(float(share))
    return (
        weighed.withColumn("level", (to_share - capped) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    df: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 29,
    range_rows: int = 20_000,
) -> DataFrame:
    """Say how many words of every row the mix takes.

    Returns ``record`` (a struct of the input's columns), ``size`` (words of
    the text), ``source_size``, ``target`` and ``taken``: the words taken from
    the row, repeats counted.  A source's ``taken`` words add up to its target
    rounded down.  Null texts have size 0 and null sources form a source.  Rows
    with equal keys share a cut that falls on them, each losing less than a
    word to rounding.  The same input gives the same mix on every run.
    ``range_rows`` is about how many rows one task sorts.
    """
    sized = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("record"),
        F.col(source).alias("source"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("draw"),
        word_count(text).alias("size"),
    )
    slim = sized.select("source", "draw", "size").checkpoint()
    bits = max(1, min(40, (slim.count() // range_rows).bit_length()))
    ranged = slim.withColumn("range", F.shiftright("draw", 64 - bits))
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("words")).checkpoint()
    totals = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weights, share, max_epochs)
    budgets = targets.select(
        "source",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(0).cast("long").alias("epochs"),
    ).withColumn("rest", F.floor("target") - F.col("epochs") * F.col("source_size")).checkpoint()

    same = F.col("r.source").eqNullSafe(F.col("b.source"))
    up_to = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("words").over(up_to), F.lit(0))
    last_range = (
        ranges.withColumn("before", before).alias("r").join(budgets.alias("b"), same)
        .where("before <= rest and rest < before + words")
        .select("r.source", "range", "before", "rest")
    )
    in_range = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        ranged.alias("r")
        .join(last_range.alias("b"), same & (F.col("r.range") == F.col("b.range")))
        .groupBy("r.source", "draw", "before", "rest").agg(F.sum("size").alias("words"))
        .withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(in_range), F.lit(0)))
        .where("before <= rest and rest < before + words")
        .select("source", F.col("draw").alias("cut"), ((F.col("rest") - F.col("before")) / F.col("words")).alias("part"))
    )
    plan = budgets.alias("r").join(cuts.alias("b"), same, "left").select("r.*", "cut", "part").checkpoint()
    again = (
        F.when(F.col("draw") < F.col("cut"), F.col("size"))
        .when(F.col("draw") == F.col("cut"), F.floor(F.col("size") * F.col("part") + 1e-6))
        .otherwise(0)
    )
    # One row per source: small enough for every task, unless there are very many sources.
    if has_at_most(plan, BROADCAST_MAX_ROWS // 16):
        plan = F.broadcast(plan)
    return sized.alias("r").join(plan.alias("b"), same).select(
        "record", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + again).cast("long").alias("taken"),
    )


def mixed_documents(df: DataFrame, **options) -> DataFrame:
    """The rows of ``df`` as often as the mix takes them.

    Whole repeats of a text stay as they are; a text that a budget cuts ends
    after its last word taken.  Rows of which nothing is taken are left out.
    """
    text = options.get("text", "text")
    mixed = mix_sources(df, **options).where("taken > 0")
    whole = F.expr("taken div size")
    part = F.col("taken") - whole * F.col("size")
    copies = mixed.select(
        "record",
        F.explode(F.concat(
            F.array_repeat(F.lit(-1).cast("long"), whole.cast("int")),
            F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<long>")),
        )).alias("words"),
    )
    cut = F.array_join(F.slice(F.regexp_extract_all(f"record.`{text}`", F.lit(UP_TO_WORD), F.lit(0)), 1, F.col("words")), "")
    kept = {text: F.when(F.col("words") < 0, F.col(f"record.`{text}`")).otherwise(cut).alias(text)}
    return copies.select(*[kept.get(c, F.col(f"record.`{c}`")) for c in df.columns])
