"""Column expressions for budgets, budget percentages and spending totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, rint, when

from pennytrail.functions.text import number
from pennytrail.schema import (
    CATEGORIES,
    DEFAULT_BUDGET,
    EXTRAORDINARY,
    MICRO,
    PRIMARY,
    SPEND_COLUMNS,
)


def usable_budget(
    value: Column | str, fallback: float = DEFAULT_BUDGET, positive: bool = False
) -> Column:
    """Parse a budget, using `fallback` if it is unparseable (or <= 0 when `positive` is set)."""
    budget = number(value)
    if positive:
        budget = when(budget > 0, budget)
    return coalesce(budget, lit(float(fallback)))


def budget_percentage(spend: Column, budget: Column) -> Column:
    """Return `spend` as an uncapped percentage of `budget`; 0 if either is null or budget <= 0."""
    return coalesce(when(budget > 0, spend / budget * 100), lit(0.0))


def round_cents(value: Column) -> Column:
    """Round to two decimal places using half-even rounding."""
    return rint(value * 100) / 100


def spend_aggregates(
    amount_col: str = "amount", category_col: str = "category"
) -> list[Column]:
    """Build the aggregate expressions for `SPEND_COLUMNS`.

    Any label containing "micro" counts as micro spending, so manually assigned model labels work
    too. Unknown labels count toward the total only.
    """
    amount = col(amount_col)
    label = col(category_col)
    # Lowercasing is slow, so skip it for the rule-based categories, which do not need it.
    normalized_label = when(label.isin(*CATEGORIES), label).otherwise(lower(label))
    spend_exprs = (
        amount,
        when(normalized_label.contains(MICRO), amount),
        when(label == PRIMARY, amount),
        when(label == EXTRAORDINARY, amount),
    )
    return [
        coalesce(F.sum(expr), lit(0.0)).alias(name)
        for name, expr in zip(SPEND_COLUMNS, spend_exprs, strict=True)
    ]
