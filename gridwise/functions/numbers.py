"""Strict number parsing for text inputs.

A number is decimal text with an optional sign, fraction and exponent, after
trimming spaces.  Anything else (``NA``, ``1d``, ``Infinity``, empty) is not a
number and yields null, so callers can quarantine the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def no_negative_zero(c: Column) -> Column:
    """Map -0.0 to 0.0 and leave every other value alone."""
    return F.when(c == 0.0, F.lit(0.0)).otherwise(c)


NUMBER_CHARS = "0123456789.eE+-"


def parse_number(text: Column) -> Column:
    """Nearest double of strict decimal text, or null when it is not a number.

    Text made only of digits, sign, point and exponent characters that also
    casts to a double is exactly the text matching :data:`NUMBER_PATTERN`;
    this form avoids a regular expression per value.
    """
    t = F.trim(text)
    v = t.try_cast("double")
    only_number_chars = (F.translate(t, NUMBER_CHARS, "") == "") & (t != "")
    return F.when(only_number_chars & v.isNotNull(), no_negative_zero(v))
