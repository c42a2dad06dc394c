"""Date arithmetic on timezone-naive timestamps, and parsers for alternative timestamp formats."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftlake.functions.casts import month_number

EPOCH = datetime(1970, 1, 1)

# Match "4 Mar 2025, 19:05" and "2025-03-04 19:05:00", respectively.
_DAY_FIRST_PATTERN = (
    r"\A([0-9]{1,2}) ([A-Za-z]{3}) (?!0000)([0-9]{4}), ([0-9]{2}):([0-9]{2})\z"
)
_ISO_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def now() -> datetime:
    """Return the current UTC time as a naive datetime. Jobs use this as their default timestamp."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` alone would apply the system time zone."""
    return F.lit(timestamp and timestamp.isoformat(" ")).cast("timestamp_ntz")


def week_start(time: str | Column) -> Column:
    """Truncate a timestamp to Monday 00:00 of its week."""
    return F.trunc(F.to_date(time), "week").cast("timestamp_ntz")


def add_weeks(start: str | Column, weeks: Column) -> Column:
    """Return midnight on the date the given number of weeks after ``start``."""
    return F.date_add(F.to_date(start), weeks * 7).cast("timestamp_ntz")


def weeks_between(start: str | Column, end: str | Column) -> Column:
    """Return the number of weeks between two week start dates."""
    return (F.datediff(end, start) / 7).cast("int")


def normalize_spaces(text: Column) -> Column:
    """Replace non-breaking spaces with regular spaces and trim the result."""
    return F.trim(
        F.translate(text, "\N{NARROW NO-BREAK SPACE}\N{NO-BREAK SPACE}", "  ")
    )


def day_first_timestamp(text: Column) -> Column:
    """Parse a timestamp such as ``4 Mar 2025, 19:05``. Return null for any other format."""
    day, year, hour, minute = (
        F.regexp_extract(text, _DAY_FIRST_PATTERN, group).try_cast("int")
        for group in (1, 3, 4, 5)
    )
    month = month_number(F.regexp_extract(text, _DAY_FIRST_PATTERN, 2))
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))


def iso_timestamp(text: Column) -> Column:
    """The time that ``2025-03-04 19:05:00`` names; null for any other text."""
    return F.when(text.rlike(_ISO_PATTERN), text.try_cast("timestamp_ntz"))
