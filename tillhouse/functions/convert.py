"""Conversions from raw strings to typed values. Invalid input returns null instead of raising.

Spark's casts accept more than the source formats allow (``1d``, ``Infinity``, tabs, timestamps with
seconds), so each conversion validates the format first.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers in CSV exports (the pandas defaults). Matched exactly, without trimming.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_NULL_MARKERS_SQL = "array({})".format(
    ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
)

_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
_FIXED_POINT_PATTERN = r"\A *+[+-]?+\d++(?:\.\d*+)?+ *+\z"
_SIGN_AND_MANTISSA_PATTERN = r"\A *+(?<sign>[+-]?+)(?<mantissa>[\d.]++).*"
_DAY_FIRST_TIMESTAMP_PATTERN = r"\A(\d\d?)-(\d\d?)-(?!0000)(\d{4}) (\d\d?:\d\d?)\z"
_YEAR_FIRST_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"


def is_missing(text: Column) -> Column:
    """Check whether the text is one of the null markers."""
    return F.array_contains(F.expr(_NULL_MARKERS_SQL), text)


def null_if_missing(text: Column) -> Column:
    """Replace null markers with null, leaving all other text unchanged."""
    return F.when(~is_missing(text), text)


def is_number(text: Column) -> Column:
    """Check for a decimal number with an optional sign, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def is_integer(text: Column) -> Column:
    """Check whether the text is an optionally signed integer that fits in 64 bits."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("long").isNotNull()


def to_double(text: Column) -> Column:
    """Parse to the nearest double. Overflow returns null because bronze never stores infinity."""
    value = F.when(is_number(text), text.try_cast("double"))
    return F.when(F.abs(value) <= sys.float_info.max, text.try_cast("double"))


def to_long(text: Column) -> Column:
    """Parse to a long with full 64-bit precision, truncating toward zero (``-2.9`` becomes -2)."""
    # Shift the decimal point by the exponent and truncate as a string, since a cast would round.
    mantissa = F.regexp_replace(text, _SIGN_AND_MANTISSA_PATTERN, "${sign}0${mantissa}")
    exponent = F.coalesce(
        F.regexp_extract(text, "[eE](.*)", 1).try_cast("int"), F.lit(0)
    )
    decimal_pos = F.length(F.substring_index(mantissa, ".", 1)) + exponent
    truncated = F.rpad(
        F.replace(mantissa, F.lit(".")), decimal_pos, F.lit("0")
    ).try_cast("long")
    magnitude = F.abs(text.try_cast("double"))
    scaled = F.when(magnitude < 0.5, 0).when(magnitude < 1e19, truncated)
    integer_part = F.substring_index(text, ".", 1).try_cast("long")
    return F.when(text.rlike(_FIXED_POINT_PATTERN), integer_part).when(
        is_number(text), scaled
    )


def to_day_first_time(text: Column) -> Column:
    """Parse ``day-month-year hour:minute`` as a TIMESTAMP_NTZ. Zero-padding is optional."""
    year_first = F.regexp_replace(text, _DAY_FIRST_TIMESTAMP_PATTERN, "$3-$2-$1 $4")
    return F.when(
        text.rlike(_DAY_FIRST_TIMESTAMP_PATTERN), year_first.try_cast("timestamp_ntz")
    )


def to_year_first_date(text: Column) -> Column:
    """Parse ``year-month-day`` as a date. Zero-padding is optional."""
    return F.when(text.rlike(_YEAR_FIRST_DATE_PATTERN), text.try_cast("date"))
