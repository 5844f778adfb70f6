"""Loaders that turn the stored tables into spatial sets.

Each loader reads one Parquet table from a folder and projects only the
columns a job needs, so the scan's ``ReadSchema`` stays narrow and filters on
plain columns reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwise.functions.numbers import no_negative_zero


def table_path(folder: str, name: str) -> str:
    """Where the table ``name`` of ``folder`` is stored."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def landmark_points(
    spark: SparkSession, folder: str, *extra: str
) -> DataFrame:
    """Landmarks with a position, as a point set ``(point_id, x, y, ...)``."""
    lm = read_table(spark, folder, "landmarks")
    return lm.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        "point_id", "x", "y", *extra
    )


def normalise_box(df: DataFrame, x1="x1", y1="y1", x2="x2", y2="y2") -> DataFrame:
    """Replace two opposite corners with ``xmin, ymin, xmax, ymax``."""
    return df.select(
        *[c for c in df.columns if c not in (x1, y1, x2, y2)],
        F.least(x1, x2).alias("xmin"),
        F.least(y1, y2).alias("ymin"),
        F.greatest(x1, x2).alias("xmax"),
        F.greatest(y1, y2).alias("ymax"),
    )


def zip_boxes(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Distinct postal boxes with normalised corners ``(zcta, xmin, ...)``.

    Rows that share a zcta are exact copies, so keeping one row per zcta is
    the same as keeping distinct rows, and hashes one short key.
    """
    zb = read_table(spark, folder, "zip_boxes").select(
        "zcta", "x1", "y1", "x2", "y2", *extra
    )
    return normalise_box(zb.dropDuplicates(["zcta"]))


def arrival() -> list[Column]:
    """The order in which copies of a ride count: by arrival, pickup time and position, nulls last."""
    columns = [F.col("received_at"), F.col("pickup_at")]
    for c in ("pickup_lon", "pickup_lat"):
        columns += [F.col(c).isNull().alias(f"no_{c}"), F.col(c)]
    return columns


def unique_rides(
    spark: SparkSession, folder: str, *columns: str, where=None
) -> DataFrame:
    """One row per ride_id of ``cab_rides``, with ``columns`` beside it.

    Rows sharing a ride_id are copies of one ride.  Of those that pass ``where``
    the one received first counts, ties by :func:`arrival`, as it does in a stream.
    The filter is applied
    before the shuffle on ride_id, so it reaches the scan and shrinks what is
    shuffled.
    """
    rides = read_table(spark, folder, "cab_rides")
    if where is not None:
        rides = rides.where(where)
    if not columns:
        return rides.select("ride_id").distinct()
    copies = F.struct(F.struct(*arrival()).alias("arrival"), F.struct(*columns).alias("kept"))
    return rides.groupBy("ride_id").agg(F.min(copies).alias("first")).select("ride_id", "first.kept.*")


def first_received_rides(spark: SparkSession, folder: str) -> DataFrame:
    """``(ride_id, pickup_at, pickup_lon, pickup_lat)`` of each ride's first received row.

    Rows received together are ordered by pickup time, then position, nulls last.
    Filter the result, not the table: a later row never stands in for the first.
    """
    first = read_table(spark, folder, "cab_rides").groupBy("ride_id").agg(F.min(F.struct(*arrival())).alias("first"))
    return first.select("ride_id", "first.pickup_at", "first.pickup_lon", "first.pickup_lat")


def pickup_points(spark: SparkSession, folder: str, *extra: str, where=None) -> DataFrame:
    """Distinct rides with a pickup position as points ``(ride_id, x, y)``."""
    has_pos = F.col("pickup_lon").isNotNull() & F.col("pickup_lat").isNotNull()
    if where is not None:
        has_pos = has_pos & where
    rides = unique_rides(spark, folder, "pickup_lon", "pickup_lat", *extra, where=has_pos)
    return rides.select(
        "ride_id",
        no_negative_zero(F.col("pickup_lon")).alias("x"),
        no_negative_zero(F.col("pickup_lat")).alias("y"),
        *extra,
    )
