"""Rule-based classification using nine percentile thresholds per ledger and seven ordered rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, get, greatest, least, lit

from pennytrail.functions.money import budget_percentage
from pennytrail.functions.relational import named
from pennytrail.operators.ledgers import Ledgers
from pennytrail.operators.ranking import percentile_column
from pennytrail.schema import EXTRAORDINARY, MICRO_OCCASIONAL, MICRO_RECURRING, PRIMARY


class Threshold(NamedTuple):
    """A feature percentile, clamped between a floor and a ceiling."""

    feature: str
    fraction: float
    floor: float
    ceiling: float = float("inf")

    def bound(self, percentile: Column) -> Column:
        """Clamp a percentile value to this threshold's floor and ceiling."""
        return least(greatest(percentile, lit(float(self.floor))), lit(self.ceiling))


Thresholds = Mapping[str, Threshold]

# The percentile and floor of each threshold. The floors suit everyday prices of about 1 to 40;
# pass a modified copy for another currency.
THRESHOLDS: Thresholds = {
    "amount_low": Threshold("amount", 0.35, 8.0),
    "amount_primary": Threshold("amount", 0.55, 12.0),
    "amount_extra": Threshold("amount", 0.80, 25.0),
    "freq_low": Threshold("frequency", 0.30, 1.0, ceiling=2.0),
    "freq_repeat": Threshold("frequency", 0.50, 3.0),
    "freq_high": Threshold("frequency", 0.70, 4.0),
    "impact_recurring": Threshold("monthly_impact", 0.45, 20.0),
    "impact_primary": Threshold("monthly_impact", 0.75, 60.0),
    "pct_primary": Threshold("budget_pct", 0.75, 12.0),
}

RULE_INPUTS = ("amount", "frequency", "monthly_impact", "budget_pct")

# Values often equal a threshold, so comparisons must tolerate floating-point interpolation error.
TOLERANCE = 1e-9


def _at_least(threshold: str) -> str:
    feature = THRESHOLDS[threshold].feature
    return f"coalesce({feature}, 0D) >= {threshold} - abs({threshold}) * {TOLERANCE}"


def _at_most(threshold: str) -> str:
    feature = THRESHOLDS[threshold].feature
    return f"coalesce({feature}, 0D) <= {threshold} + abs({threshold}) * {TOLERANCE}"


_RARE = _at_most("freq_low")
_REPEATED = _at_least("freq_repeat")
_FREQUENT = _at_least("freq_high")
_SIZEABLE = _at_least("amount_primary")
_WEIGHTY = _at_least("impact_primary")

# Rules 1 to 7 as (category, SQL condition) pairs. The first matching rule sets the category.
RULES = (
    (EXTRAORDINARY, f"{_RARE} AND {_at_least('amount_extra')}"),
    (
        PRIMARY,
        f"{_REPEATED} AND {_SIZEABLE} AND ({_WEIGHTY} OR {_at_least('pct_primary')})",
    ),
    (
        MICRO_RECURRING,
        f"{_FREQUENT} AND NOT {_SIZEABLE} AND {_at_least('impact_recurring')}",
    ),
    (
        MICRO_OCCASIONAL,
        f"{_RARE} AND {_at_most('amount_low')} AND {_at_most('impact_recurring')}",
    ),
    (MICRO_RECURRING, _FREQUENT),
    (PRIMARY, f"{_SIZEABLE} AND {_WEIGHTY}"),
    (MICRO_OCCASIONAL, "true"),
)


def required_percentiles(thresholds: Thresholds = THRESHOLDS) -> dict[str, list[float]]:
    """Return the percentile fractions required by the thresholds, grouped by feature."""
    fractions: dict[str, list[float]] = {}
    for threshold in thresholds.values():
        fractions.setdefault(threshold.feature, []).append(threshold.fraction)
    return fractions


def threshold_columns(thresholds: Thresholds = THRESHOLDS) -> dict[str, Column]:
    """Build one column per threshold from percentile arrays in `required_percentiles` order."""
    fractions = required_percentiles(thresholds)
    return {
        name: t.bound(
            get(percentile_column(t.feature), fractions[t.feature].index(t.fraction))
        )
        for name, t in thresholds.items()
    }


def threshold_table(
    features: Ledgers, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return one row per ledger with its exact thresholds."""
    percentiles = features.percentiles(required_percentiles(thresholds))
    return percentiles.select(*features.keys, *named(threshold_columns(thresholds)))


def with_thresholds(
    features: Ledgers, thresholds: Thresholds = THRESHOLDS, estimate: bool = False
) -> Ledgers:
    """Add per-ledger thresholds to each row. With `estimate`, oversized ledgers use sketches."""
    features.require(*RULE_INPUTS)
    fractions = required_percentiles(thresholds)
    return (
        features.with_percentiles(fractions, estimate)
        .with_columns(**threshold_columns(thresholds))
        .drop(*map(percentile_column, fractions))
    )


def apply_rules(rows: DataFrame) -> DataFrame:
    """Add `rule_no` and `category` to rows that have feature and threshold columns."""
    cases = " ".join(
        f"WHEN {cond} THEN {rule_no}" for rule_no, (_, cond) in enumerate(RULES, 1)
    )
    categories = ", ".join(f"'{category}'" for category, _ in RULES)
    return rows.withColumn("rule_no", expr(f"CASE {cases} END")).withColumn(
        "category", expr(f"elt(rule_no, {categories})")
    )


def classify(features: Ledgers, thresholds: Thresholds = THRESHOLDS) -> Ledgers:
    """Add `rule_no` and `category` using per-ledger thresholds. Nulls are treated as 0."""
    return (
        with_thresholds(features, thresholds).transform(apply_rules).drop(*thresholds)
    )


def classify_under_budgets(
    features: Ledgers, budgets: Sequence[float], thresholds: Thresholds = THRESHOLDS
) -> Ledgers:
    """Return each expense's `category` per `trial_budget`, with the original as `own_category`.

    The budget percentage and its percentile both scale linearly with monthly impact, so
    percentiles are computed once and reused for every budget.
    """
    pct_threshold = thresholds["pct_primary"]
    unbounded = Threshold("monthly_impact", pct_threshold.fraction, float("-inf"))
    budget = col("trial_budget").cast("double")
    return (
        with_thresholds(features, {**thresholds, "_impact_at_share": unbounded})
        .transform(apply_rules)
        .with_columns(
            own_category=col("category"), trial_budget=explode(lit(list(budgets)))
        )
        .with_columns(
            budget=budget,
            budget_pct=budget_percentage(col("monthly_impact"), budget),
            pct_primary=pct_threshold.bound(
                budget_percentage(col("_impact_at_share"), budget)
            ),
        )
        .transform(apply_rules)
        .drop(*thresholds, "_impact_at_share")
    )
