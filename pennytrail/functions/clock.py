"""Date and time parsing and formatting, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lpad,
    rint,
    substring,
    substring_index,
    trunc,
    when,
)

from pennytrail.functions.text import cast_to_string, number, strip_whitespace

DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"


def valid_date(value: Column | str) -> Column:
    """Parse a date in strict `YYYY-M-D` format, returning null if it is malformed or invalid."""
    text = cast_to_string(value)
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def month_start(value: Column | str) -> Column:
    """Truncate a date to the first day of its month, returning null if it is invalid."""
    return trunc(valid_date(value), "month")


def format_month(date: Column | str) -> Column:
    """Format a date as `YYYY-MM`."""
    return substring(cast_to_string(date), 1, 7)


def decimal_hour(value: Column | str) -> Column:
    """Convert `H:M` to hours with two decimals (14:30 becomes 14.5). Plain numbers pass through."""
    text = strip_whitespace(value)
    hour, minute = _split_hour_minute(text)
    hundredths = rint((hour.try_cast("int") * 60 + minute.try_cast("int")) * 100 / 60)
    return when(text.rlike(TIME_PATTERN), hundredths / 100).otherwise(number(value))


def normalize_date(value: Column | str, now: Column | str) -> Column:
    """Normalize a date to `YYYY-MM-DD`. Nulls default to `now`; malformed values become null."""
    text = cast_to_string(value)
    return when(text.isNull(), substring(cast_to_string(now), 1, 10)).otherwise(
        cast_to_string(valid_date(text))
    )


def normalize_time(value: Column | str, now: Column | str) -> Column:
    """Normalize a time to `HH:MM`. Nulls default to `now`; malformed values become null."""
    text = cast_to_string(value)
    padded = concat_ws(":", *(lpad(part, 2, "0") for part in _split_hour_minute(text)))
    return when(text.isNull(), time_of_day(now)).when(text.rlike(TIME_PATTERN), padded)


def time_of_day(moment: Column | str) -> Column:
    """Format a timestamp as `HH:MM`."""
    return substring(cast_to_string(moment), 12, 5)


def _split_hour_minute(text: Column) -> tuple[Column, Column]:
    return substring_index(text, ":", 1), substring_index(text, ":", -1)
