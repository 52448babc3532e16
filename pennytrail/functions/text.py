"""Parse names and numbers from user-entered text. Invalid input returns null and never raises."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, col, lit, when

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain cast would also accept "NaN", "inf" and "5d".
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
MAX_MAGNITUDE = 1e15


def cast_to_string(value: Column | str) -> Column:
    """Cast a column of any type to string."""
    return (col(value) if isinstance(value, str) else value).cast("string")


def strip_whitespace(value: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(cast_to_string(value), lit(WHITESPACE))


def null_to_empty(value: Column | str) -> Column:
    """Cast to string, replacing null with the empty string."""
    return coalesce(cast_to_string(value), lit(""))


def clean_name(value: Column | str) -> Column:
    """Trim a name and map null to the empty string. Names stay case- and accent-sensitive."""
    return coalesce(strip_whitespace(value), lit(""))


def number(value: Column | str) -> Column:
    """Parse a finite decimal number as a double, returning null if invalid or out of range."""
    text = strip_whitespace(value)
    parsed = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(parsed) < MAX_MAGNITUDE), parsed)


def parse_numeric_column(df: DataFrame, col_name: str) -> Column:
    """Parse a column like `number`, skipping the string round trip if it is already numeric."""
    if dict(df.dtypes).get(col_name) not in ("int", "bigint", "double"):
        return number(col_name)
    value = col(col_name).cast("double")
    return when(F.abs(value) < MAX_MAGNITUDE, value)


def whole_number(value: Column | str) -> Column:
    """Parse a value with `number` and truncate it toward zero."""
    return number(value).cast("bigint")
