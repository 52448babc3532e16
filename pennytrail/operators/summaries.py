"""Totals and reports over ledger rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    posexplode,
    row_number,
    try_divide,
)

from pennytrail.functions.money import budget_percentage, round_cents, spend_aggregates
from pennytrail.functions.relational import where_derived
from pennytrail.functions.vectors import collect_sorted
from pennytrail.operators.ledgers import Ledgers
from pennytrail.schema import ACCOUNT_KEY, MICRO_OCCASIONAL, MICRO_RECURRING

REPORT_COLUMNS = (
    "expense_name",
    "category",
    "amount",
    "txn_date",
    "txn_time",
    "frequency",
    "monthly_impact",
    "budget_pct",
)
_ROUNDED_IN_REPORT = ("amount", "frequency", "monthly_impact", "budget_pct")


def ledger_totals(rows: DataFrame, keys: Sequence[str] = ACCOUNT_KEY) -> DataFrame:
    """Compute the count, sum and mean of each ledger's conformed amounts.

    Rows with a null amount act as placeholders, so an empty ledger still appears with zeros.
    """
    totals = rows.groupBy(*keys).agg(
        count("amount").alias("n_expenses"), F.sum("amount").alias("total_spend")
    )
    return with_mean_spend(totals)


def with_mean_spend(totals: DataFrame) -> DataFrame:
    """Derive `mean_spend` from `total_spend` and `n_expenses`. All are 0 for an empty ledger."""
    return totals.withColumn(
        "mean_spend", try_divide("total_spend", "n_expenses")
    ).fillna(0, ["n_expenses", "total_spend", "mean_spend"])


def spend_by_category(
    classified: Ledgers, group_by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Return `n_rows`, `budget`, the four spending totals and `micro_pct` per ledger.

    `group_by` adds grouping columns within each ledger, and `extra` adds aggregates.
    """
    classified.require("amount", "category", "budget")
    totals = classified.aggregate(
        group_by,
        count("*").alias("n_rows"),
        F.max("budget").alias("budget"),
        *spend_aggregates(),
        *extra,
    )
    return with_micro_pct(totals.rows)


def with_micro_pct(totals: DataFrame) -> DataFrame:
    """Add `micro_pct`, which is `micro_spend` as a percentage of `budget`."""
    return totals.withColumn(
        "micro_pct", budget_percentage(col("micro_spend"), col("budget"))
    )


def category_counts(classified: Ledgers, group_by: Sequence[str] = ()) -> DataFrame:
    """Count rows per ledger and category, with `rank_no` by descending count, then category."""
    classified.require("category", *group_by)
    keys = [*classified.keys, *group_by]
    sorted_counts = collect_sorted(
        (-col("n_rows")).alias("_order"), "category", "n_rows"
    )
    return (
        classified.aggregate([*group_by, "category"], count("*").alias("n_rows"))
        .aggregate(group_by, sorted_counts.alias("_ranking"))
        .rows.select(*keys, posexplode("_ranking").alias("_place", "_entry"))
        .select(
            *keys,
            "_entry.category",
            "_entry.n_rows",
            (col("_place") + 1).alias("rank_no"),
        )
    )


def report(classified: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Select `id_columns` and `REPORT_COLUMNS` for display, rounding metrics to two decimals."""
    rounded = {name: round_cents(col(name)) for name in _ROUNDED_IN_REPORT}
    return classified.withColumns(rounded).select(*id_columns, *REPORT_COLUMNS)


def filter_named_micro_expenses(classified: Ledgers) -> Ledgers:
    """Keep micro expenses with a non-empty name, filling null amounts with 0."""
    is_micro = col("category").isin(MICRO_OCCASIONAL, MICRO_RECURRING)
    micro_expenses = classified.transform(
        where_derived, is_micro & (col("expense_name") != "")
    )
    return micro_expenses.with_columns(amount=coalesce("amount", lit(0.0)))


def top_micro_expenses(classified: Ledgers, top_n: int = 5) -> DataFrame:
    """Return each ledger's `top_n` expense names by total micro spend."""
    name_totals = filter_named_micro_expenses(classified).aggregate(
        ["expense_name"],
        count("*").alias("n_rows"),
        count_distinct("txn_month").alias("n_months"),
        F.round(F.sum("amount"), 2).alias("micro_spend"),
    )
    # Spark takes a per-task top N before the shuffle, so no task collects all of a ledger's names.
    window = Window.partitionBy(*classified.keys).orderBy(
        desc("micro_spend"), "expense_name"
    )
    ranked = name_totals.with_columns(rank_no=row_number().over(window))
    return ranked.where(col("rank_no") <= top_n).rows
