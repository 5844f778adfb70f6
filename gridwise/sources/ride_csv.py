"""Raw taxi ride CSV lines to typed pickup rows.

A line is split on commas with no quoting.  Header lines are dropped wherever
they occur (files are often concatenated), as are empty lines.  A data line
is valid when it has at least 7 fields, field 1 starts with a date-time
``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss``, and fields 5 and 6
(pickup longitude and latitude) are numbers once surrounding spaces are
trimmed.  Everything else is quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwise.functions.numbers import parse_number

# The header line of the yellow-cab ride files, as the feed writes it.
RIDE_CSV_HEADER = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,"
    "trip_distance,pickup_longitude,pickup_latitude,RateCodeID,store_and_fwd_flag,"
    "dropoff_longitude,dropoff_latitude,payment_type,fare_amount,extra,mta_tax,"
    "tip_amount,tolls_amount,improvement_surcharge,total_amount"
)
DATETIME_PREFIX = r"^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}) \d{2}:\d{2}:[0-5]\d"


def _text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_data_line(line: Column) -> Column:
    """False for empty lines and header lines."""
    t = _text(line)
    return (t != "") & (t != RIDE_CSV_HEADER)


def parse_ride_line(line: Column) -> Column:
    """``struct(pickup_at, pickup_lon, pickup_lat, reason)`` of one data line."""
    fields = F.split(_text(line), ",")
    when = F.get(fields, 1)

    def part(start: int, length: int) -> Column:
        return F.substring(when, start, length).cast("int")

    # Built from its parts so no session time zone is involved; an impossible
    # calendar date (month 13, February 30) yields null.
    pickup_at = F.when(
        when.rlike(DATETIME_PREFIX),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
        ),
    )
    lon, lat = parse_number(F.get(fields, 5)), parse_number(F.get(fields, 6))
    reason = (
        F.when(F.size(fields) < 7, F.lit("fewer than 7 fields"))
        .when(pickup_at.isNull(), F.lit("bad pickup time"))
        .when(lon.isNull() | lat.isNull(), F.lit("bad pickup position"))
    )
    return F.struct(
        pickup_at.alias("pickup_at"),
        lon.alias("pickup_lon"),
        lat.alias("pickup_lat"),
        reason.alias("reason"),
    )


def parse_ride_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, pickup_at, pickup_lon, pickup_lat, reason)`` of every data line."""
    data = lines.where(is_data_line(F.col("line")))
    return data.select("line_id", parse_ride_line(F.col("line")).alias("r")).select(
        "line_id", "r.*"
    )
