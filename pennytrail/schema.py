"""Shared column names, labels, defaults and schema validation helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

ACCOUNT_KEY = ("account_id",)
LINE_KEY = ("line_id", "account_id")

# The six columns of a stored ledger, in storage order.
LEDGER_COLUMNS = (
    "expense_id",
    "expense_name",
    "amount",
    "txn_date",
    "txn_time",
    "frequency",
)

BASIC_FEATURES = ("amount", "hour_decimal", "frequency")
FEATURES = (*BASIC_FEATURES, "monthly_impact", "budget_pct")

SPEND_COLUMNS = ("total_spend", "micro_spend", "primary_spend", "extraordinary_spend")

# Values of the `source` column. History sorts before the current ledger.
HISTORY, CURRENT = 0, 1

EXTRAORDINARY = "extraordinary"
MICRO_OCCASIONAL = "micro_occasional"
MICRO_RECURRING = "micro_recurring"
PRIMARY = "primary"
CATEGORIES = (EXTRAORDINARY, MICRO_OCCASIONAL, MICRO_RECURRING, PRIMARY)

MICRO = "micro"
UNDEFINED = "undefined"

# Sentinel for a null cluster in grouping and join keys.
NO_CLUSTER = -1

DEFAULT_BUDGET = 500.0


def require_columns(
    rows: DataFrame, names: Iterable[str], label: str = "The input"
) -> None:
    """Raise ValueError if `rows` is missing any required column."""
    existing = set(rows.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"{label} lacks required columns: {', '.join(missing)}")


def ensure_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add any named columns missing from `rows` as null string columns."""
    existing = set(rows.columns)
    missing = {name: lit(None).cast("string") for name in names if name not in existing}
    return rows.withColumns(missing) if missing else rows


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    row = lit(None).cast(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.range(0).select(row.alias("row")).select("row.*")
