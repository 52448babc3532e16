"""Parse raw ledger text into typed rows with monthly frequencies.

There are two cleaning paths. Rows for storage are *conformed*: missing values get defaults, so an
invalid amount becomes 0. Rows for analysis are *prepared*: an invalid amount stays null, which
excludes the row from clustering. Neither path drops rows, and repeated purchases are valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from pennytrail.functions.clock import decimal_hour, month_start
from pennytrail.functions.relational import named
from pennytrail.functions.text import (
    cast_to_string,
    clean_name,
    number,
    parse_numeric_column,
    null_to_empty,
    whole_number,
)
from pennytrail.operators.ledgers import Ledgers
from pennytrail.schema import (
    ACCOUNT_KEY,
    CURRENT,
    HISTORY,
    LEDGER_COLUMNS,
    ensure_columns,
)

# Grouping keys for monthly frequency: the number of purchases with the same name in a month.
FREQUENCY_KEYS = ("expense_name", "txn_month")


def frequency_key_columns() -> dict[str, Column]:
    """Return the expressions that derive `FREQUENCY_KEYS` from raw or conformed rows."""
    return {
        "expense_name": clean_name("expense_name"),
        "txn_month": month_start("txn_date"),
    }


def conform(rows: DataFrame) -> DataFrame:
    """Cast the six ledger columns to their storage types. Only `expense_id` can remain null."""
    rows = ensure_columns(rows, LEDGER_COLUMNS)
    return rows.withColumns(
        {
            "expense_id": parse_numeric_column(rows, "expense_id").cast("bigint"),
            "expense_name": clean_name("expense_name"),
            "amount": coalesce(parse_numeric_column(rows, "amount"), lit(0.0)),
            "txn_date": null_to_empty("txn_date"),
            "txn_time": null_to_empty("txn_time"),
            "frequency": coalesce(
                parse_numeric_column(rows, "frequency").cast("bigint"), lit(0)
            ),
        }
    )


def recompute_frequencies(ledgers: Ledgers) -> Ledgers:
    """Recompute frequencies of conformed rows. Unnamed rows get 0; undated rows keep theirs."""
    frequency = (
        when(col("expense_name") == "", 0)
        .when(isnotnull("_month"), col("_purchases"))
        .otherwise(col("frequency"))
    )
    return (
        ledgers.with_columns(_month=month_start("txn_date"))
        .annotate(["expense_name", "_month"], _purchases=count("*"))
        .with_columns(frequency=frequency)
        .drop("_month", "_purchases")
    )


def conform_and_recount(ledgers: Ledgers) -> Ledgers:
    """Conform raw rows and recompute their frequencies."""
    return recompute_frequencies(ledgers.transform(conform))


def add_basic_features(ledgers: Ledgers) -> Ledgers:
    """Derive `txn_month` and the basic features: amount, decimal hour and monthly frequency.

    An existing numeric `hour_decimal` takes precedence over `txn_time`. An undated row keeps its
    supplied frequency, falling back to the count of same-name rows with no date and no frequency.
    """
    frequency = (
        when(col("expense_name") == "", 0.0)
        .when(isnotnull("txn_month"), col("_purchases"))
        .otherwise(coalesce("frequency", "_unresolved"))
    )
    return (
        ledgers.transform(ensure_columns, [*LEDGER_COLUMNS[1:], "hour_decimal"])
        .with_columns(
            **frequency_key_columns(),
            amount=number("amount"),
            hour_decimal=coalesce(number("hour_decimal"), decimal_hour("txn_time")),
            frequency=number("frequency"),
        )
        .annotate(
            FREQUENCY_KEYS,
            _purchases=count("*"),
            _unresolved=count_if(isnull("frequency")),
        )
        .with_columns(frequency=frequency)
        .drop("_purchases", "_unresolved")
    )


def union_ledgers(history: DataFrame, current: DataFrame) -> DataFrame:
    """Union the history and open ledger as raw rows tagged by `source`, without deduplicating."""

    def as_raw(rows: DataFrame, source: int) -> DataFrame:
        string_columns = {
            name: cast_to_string(name)
            for name in LEDGER_COLUMNS
            if name in rows.columns
        }
        return rows.withColumns({**string_columns, "source": lit(source)})

    return as_raw(history, HISTORY).unionByName(
        as_raw(current, CURRENT), allowMissingColumns=True
    )


def monthly_counts(
    rows: DataFrame, keys: Sequence[str] = ACCOUNT_KEY, **extra_conditions: Column
) -> DataFrame:
    """Count named, dated rows per name and month as `frequency`, plus any conditional counts."""
    conditions = {"frequency": _is_countable(), **extra_conditions}
    return (
        rows.withColumns(frequency_key_columns())
        .groupBy(*keys, *FREQUENCY_KEYS)
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        # Filter after aggregating so that each name and date is parsed only once.
        .where(col("frequency") > 0)
    )


def quality_counts(ledgers: Ledgers) -> DataFrame:
    """Count data quality issues per raw ledger that affect cleaning, clustering or frequencies."""
    bad_amount = col("_bad_amount")
    bad_time = col("_bad_time")
    is_stale = _is_countable() & ~number("frequency").eqNullSafe(col("_purchases"))
    metrics = {
        "n_rows": count("*"),
        "n_blank_name": count_if(col("expense_name") == ""),
        "n_bad_amount": count_if(bad_amount),
        "n_bad_date": count_if(isnull("txn_month")),
        "n_bad_time": count_if(bad_time),
        "n_incomplete": count_if(bad_amount | bad_time),
        "n_stale_frequency": count_if(is_stale),
        "n_repeated_id": count("expense_id") - count_distinct("expense_id"),
    }
    return (
        ledgers.with_columns(
            **frequency_key_columns(),
            expense_id=whole_number("expense_id"),
            _bad_amount=number("amount").isNull(),
            _bad_time=decimal_hour("txn_time").isNull(),
        )
        .annotate(FREQUENCY_KEYS, _purchases=count("*"))
        .aggregate([], *named(metrics))
        .rows
    )


def _is_countable() -> Column:
    return (col("expense_name") != "") & isnotnull("txn_month")
