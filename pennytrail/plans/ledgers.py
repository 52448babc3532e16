"""Read-only jobs that load, clean and profile ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from pennytrail.functions.money import usable_budget
from pennytrail.functions.text import number
from pennytrail.functions.vectors import is_complete
from pennytrail.operators import cleaning, features, recording, summaries
from pennytrail.operators.ledgers import Ledgers
from pennytrail.plans import inputs
from pennytrail.plans.books import LedgerCatalog, get_row_key
from pennytrail.schema import (
    ACCOUNT_KEY,
    BASIC_FEATURES,
    FEATURES,
    LEDGER_COLUMNS,
    LINE_KEY,
)
from pennytrail.sources.tables import read_table

__all__ = [
    "conform_ledger",
    "ledger_quality_report",
    "ledger_summary",
    "load_ledger",
    "monthly_frequency",
    "prepare_transactions",
    "resolve_budgets",
    "spend_features",
    "standardize_features",
    "union_history",
    "validate_transactions",
]


def conform_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast every history row to the typed six-column storage schema."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    history = catalog.history()
    return cleaning.conform(history).select(*LINE_KEY, *LEDGER_COLUMNS)


def load_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history: bool = False,
) -> DataFrame:
    """Read each account's open ledger or `history` as typed rows, with frequencies recomputed.

    If jobs in `output_dir` have added rows, `origin` and `origin_id` record their lineage.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    df = catalog.history() if history else catalog.open_rows()
    return cleaning.conform_and_recount(Ledgers.of(df)).rows.select(
        *get_row_key(df), *LEDGER_COLUMNS
    )


def union_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union each account's history and open ledger, and recompute frequencies across both."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    ledgers = Ledgers.of(inputs.both_ledgers(catalog))
    return cleaning.conform_and_recount(ledgers).rows.select(
        "source", *LINE_KEY, *LEDGER_COLUMNS
    )


def ledger_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the count, total and mean of each account's open ledger, or zeros if it is empty."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    expenses = cleaning.conform(catalog.open_rows())
    accounts = catalog.budgets()
    return summaries.ledger_totals(
        expenses.unionByName(accounts, allowMissingColumns=True)
    )


def ledger_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the blank, unparseable, stale and duplicate values in each ledger."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    ledgers = Ledgers.of(inputs.both_ledgers(catalog), ("source", *ACCOUNT_KEY))
    return cleaning.quality_counts(ledgers)


def monthly_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count historical expenses by account, expense name and calendar month."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    return cleaning.monthly_counts(catalog.history())


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate submitted expenses, normalizing the accepted ones."""
    submissions = read_table(spark, data_dir, "expense_submissions")
    return recording.validate_and_deduplicate(submissions).select(
        "submission_id", *ACCOUNT_KEY, "reject_reason", *recording.SUBMITTED_FIELDS
    )


def resolve_budgets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve a budget for every known account, flagging those that fall back to the default."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    ledger_accounts = inputs.both_ledgers(catalog).select(*ACCOUNT_KEY)
    parsed_budgets = (
        catalog.budgets()
        .withColumn("budget", number("budget"))
        .unionByName(ledger_accounts, allowMissingColumns=True)
        .groupBy(*ACCOUNT_KEY)
        .agg(F.max("budget").alias("budget"))
    )
    return parsed_budgets.select(
        *ACCOUNT_KEY,
        usable_budget("budget").alias("budget"),
        isnull("budget").alias("defaulted"),
        usable_budget("budget", positive=True).alias("positive_budget"),
    )


def prepare_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the basic features from the history: amount, decimal hour and monthly frequency."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    prepared = cleaning.add_basic_features(inputs.history(catalog))
    return prepared.rows.select(*LINE_KEY, *cleaning.FREQUENCY_KEYS, *BASIC_FEATURES)


def spend_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the five features for each historical expense, and flag complete rows."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    df = inputs.history_features(catalog).rows
    return df.select(
        *LINE_KEY, "budget", *FEATURES, is_complete(FEATURES).alias("complete")
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale the features of complete history rows to zero mean and unit variance per account."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    scaled = features.standardize(inputs.history_features(catalog))
    return scaled.rows.select(*LINE_KEY, *(f"z_{feature}" for feature in FEATURES))
