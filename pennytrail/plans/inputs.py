"""Derived input tables shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pennytrail.operators import analysis, cleaning, features, patterns
from pennytrail.operators.ledgers import Ledgers
from pennytrail.plans.books import LedgerCatalog
from pennytrail.sources.model_json import parse_models


def history(catalog: LedgerCatalog) -> Ledgers:
    """Return the raw history, keyed by account."""
    return Ledgers.of(catalog.history())


def both_ledgers(catalog: LedgerCatalog) -> DataFrame:
    """Union the raw history and open ledgers, tagging each row with its `source`."""
    return cleaning.union_ledgers(catalog.history(), catalog.open_rows())


def history_features(catalog: LedgerCatalog) -> Ledgers:
    """Compute the five features from the raw history, using each account's budget."""
    return features.build_from_raw(history(catalog), catalog.budgets())


def classified_history(catalog: LedgerCatalog) -> Ledgers:
    """Return `history_features` with a category assigned to each row."""
    return patterns.classify(history_features(catalog))


def classified_ledgers(catalog: LedgerCatalog) -> Ledgers:
    """Conform `both_ledgers` and compute features and categories over the combined rows."""
    return analysis.classify_jointly(both_ledgers(catalog), catalog.budgets())


def saved_models(catalog: LedgerCatalog) -> DataFrame:
    """Parse each account's saved model into typed columns."""
    return parse_models(catalog.models())
