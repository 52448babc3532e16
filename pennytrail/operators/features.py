"""Build and standardize the five expense features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from pennytrail.functions.clock import decimal_hour
from pennytrail.functions.money import budget_percentage, usable_budget
from pennytrail.functions.text import number
from pennytrail.functions.vectors import is_complete
from pennytrail.operators import cleaning
from pennytrail.operators.ledgers import Ledgers
from pennytrail.schema import BASIC_FEATURES, DEFAULT_BUDGET, FEATURES, require_columns

# Accepted source column names for each basic feature, in order of preference.
FEATURE_ALIASES = {
    "amount": ("monto", "Monto"),
    "hour_decimal": ("horaDecimal", "hora_decimal", "hora", "Hora"),
    "frequency": ("frecuencia", "Frecuencia"),
}

# A feature is treated as constant if its min and max agree within this relative tolerance.
CONSTANT_TOLERANCE = 1e-12

# A single budget for all ledgers, a column expression, or a lookup table of keys and `budget`.
Budget = float | Column | DataFrame


def with_budget(ledgers: Ledgers, budget: Budget = DEFAULT_BUDGET) -> Ledgers:
    """Add `budget`, falling back to the default where it is missing or unparseable."""
    if not isinstance(budget, DataFrame):
        return ledgers.with_columns(budget=usable_budget(lit(budget)))
    parsed_budgets = budget.select(*ledgers.keys, number("budget").alias("budget"))
    return (
        ledgers.drop("budget")
        .lookup(parsed_budgets)
        .with_columns(budget=coalesce("budget", lit(DEFAULT_BUDGET)))
    )


def with_impact(ledgers: Ledgers, budget: Budget = DEFAULT_BUDGET) -> Ledgers:
    """Add `budget`, `monthly_impact` (amount times frequency) and its budget share, `budget_pct`."""
    impact = col("amount") * col("frequency")
    return with_budget(ledgers, budget).with_columns(
        monthly_impact=impact, budget_pct=budget_percentage(impact, col("budget"))
    )


def build_from_raw(ledgers: Ledgers, budget: Budget = DEFAULT_BUDGET) -> Ledgers:
    """Build the five features from raw rows. Unparseable amounts and times are left null."""
    return with_impact(cleaning.add_basic_features(ledgers), budget)


def build_from_counted(ledgers: Ledgers, budget: Budget = DEFAULT_BUDGET) -> Ledgers:
    """Build the five features from conformed rows whose frequencies are up to date."""
    with_basic_features = ledgers.with_columns(
        hour_decimal=decimal_hour("txn_time"), frequency=col("frequency").cast("double")
    )
    return with_impact(with_basic_features, budget)


def build_from_conformed(ledgers: Ledgers, budget: Budget = DEFAULT_BUDGET) -> Ledgers:
    """Build the five features from conformed rows, recomputing their frequencies first."""
    return build_from_counted(cleaning.recompute_frequencies(ledgers), budget)


def available_features(columns: Sequence[str]) -> tuple[str, ...]:
    """Return all five features if `columns` contains them, otherwise the three basic ones."""
    return FEATURES if set(FEATURES) <= set(columns) else BASIC_FEATURES


def parse_feature(name: str, value: Column) -> Column:
    """Parse a raw value as a number, also accepting `H:M` if `name` is an hour column."""
    hour_names = ("hour_decimal", "txn_time", *FEATURE_ALIASES["hour_decimal"])
    is_hour = _normalize_name(name) in map(_normalize_name, hour_names)
    return decimal_hour(value) if is_hour else number(value)


def coerce_features(
    rows: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Parse any table's feature columns as numbers for clustering, without recomputing frequencies.

    If `features` is None, the three basic features are resolved by canonical name or alias, and
    replace their alias columns. Raises ValueError if the feature list is empty or a feature is
    missing.
    """
    if features is not None:
        if not features:
            raise ValueError("The feature list is empty")
        require_columns(rows, features)
        return rows.withColumns(
            {name: parse_feature(name, rows[name]) for name in features}
        )

    # Spark resolves column names case-insensitively, so disambiguate aliases by position.
    columns = rows.columns
    positional_df = rows.toDF(*(f"_{index}" for index in range(len(columns))))
    candidates = {
        feature: (feature, *aliases) for feature, aliases in FEATURE_ALIASES.items()
    }
    replaced_cols = {name for aliases in candidates.values() for name in aliases}
    candidates["hour_decimal"] += ("txn_time",)
    feature_indices = {
        feature: next(
            (columns.index(name) for name in aliases if name in columns), None
        )
        for feature, aliases in candidates.items()
    }
    if missing := [
        feature for feature, index in feature_indices.items() if index is None
    ]:
        raise ValueError(f"The input has no column for: {', '.join(missing)}")
    return positional_df.select(
        *(
            positional_df[i].alias(name)
            for i, name in enumerate(columns)
            if name not in replaced_cols
        ),
        *(
            parse_feature(name, positional_df[i]).alias(name)
            for name, i in feature_indices.items()
        ),
    )


def is_non_constant(min_value: Column, max_value: Column) -> Column:
    """Check whether a feature's range exceeds the relative `CONSTANT_TOLERANCE`."""
    return max_value - min_value > CONSTANT_TOLERANCE * greatest(
        F.abs(min_value), F.abs(max_value)
    )


def standardize(ledgers: Ledgers, features: Sequence[str] = FEATURES) -> Ledgers:
    """Filter to complete rows and add each feature's per-ledger z-score as `z_<feature>`.

    Uses the population standard deviation. Constant features get a z-score of 0.
    """
    stat_functions = {"mean": avg, "deviation": stddev_pop, "low": F.min, "high": F.max}
    stats = {
        f"_{stat}_{feature}": aggregate(feature)
        for feature in features
        for stat, aggregate in stat_functions.items()
    }

    def zscore(feature: str) -> Column:
        mean, stddev, min_value, max_value = (
            col(f"_{stat}_{feature}") for stat in stat_functions
        )
        scaled = try_divide(col(feature) - mean, stddev)
        return coalesce(when(is_non_constant(min_value, max_value), scaled), lit(0.0))

    return (
        ledgers.where(is_complete(features))
        .annotate([], **stats)
        .with_columns(**{f"z_{feature}": zscore(feature) for feature in features})
        .drop(*stats)
    )


def _normalize_name(name: str) -> str:
    return name.lower().replace("_", "")
