"""Safe casts for export strings. Invalid input returns null instead of raising an error.

Spark's built-in casts accept values that are invalid in an export (``NaN``, ``1.5d``, tabs around a
number), so each cast first validates the whole string against the expected format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

# Matches timestamps such as "Mar 4, 2025, 7:05 PM".
_TIMESTAMP_PATTERN = r"\A[A-Za-z]{3} [0-9]{1,2}, (?!0000)[0-9]{4}, (?:1[0-2]|0?[1-9]):[0-5][0-9] [AaPp][Mm]\z"

# Matches numbers such as "92.5", "5.", ".5" or "-1e2", with optional surrounding spaces.
_MANTISSA_PATTERN = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = _MANTISSA_PATTERN + r" *+\z"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?+[0-9]++)?+ *+\z"


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null. Values are not trimmed, so a single space is preserved."""
    return F.when(text != "", text)


def month_number(name: Column) -> Column:
    """Return 1 to 12 for a three-letter English month name (case-insensitive), otherwise 0."""
    return F.find_in_set(F.lower(name), F.lit(MONTHS))


def safe_timestamp(text: Column) -> Column:
    """The wall-clock time that ``Mar 4, 2025, 7:05 PM`` names.

    The time is assembled from its parts. A format-based parse would pass through the session's
    time zone and move times that fall into a daylight-saving gap.
    """
    ascii_bytes = text.cast("binary")

    def slice_bytes(start: int, length: int) -> Column:
        return F.substring(ascii_bytes, start, length).cast("string")

    month = month_number(slice_bytes(1, 3))
    day = F.substring_index(slice_bytes(5, 2), ",", 1).try_cast("int")
    year = F.substring_index(slice_bytes(8, 5), ",", 1).try_cast("int")
    pm_offset = F.when(slice_bytes(-2, 1).isin("P", "p"), 12).otherwise(0)
    hour = slice_bytes(-8, 2).try_cast("int") % 12 + pm_offset
    minute = slice_bytes(-5, 2).try_cast("int")
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)),
    )


def safe_decimal(text: Column, decimals: int = 0) -> Column:
    """Cast to decimal, rounding half away from zero. Return null if the value needs more than 38 digits."""
    magnitude = F.abs(text.try_cast("double"))
    # Scientific notation can expand to millions of digits, so only in-range values are expanded.
    within_range = F.when(magnitude < 1e-39, "0").when(magnitude < 1e39, text)
    valid_text = F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN), within_range
    )
    return valid_text.try_cast(f"decimal(38,{decimals})")


def safe_double(text: Column) -> Column:
    """Cast to the nearest double. Return null on overflow."""
    value = F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)
