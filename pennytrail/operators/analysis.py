"""Analyze an open ledger against its history.

Frequencies and thresholds come from both ledgers; reports and totals cover the open one only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from pennytrail.functions.relational import try_bitmap_join
from pennytrail.functions.screens import build_bloom_filter, screened
from pennytrail.operators import cleaning, features, patterns, summaries
from pennytrail.operators.ledgers import Ledgers
from pennytrail.schema import ACCOUNT_KEY, CURRENT, DEFAULT_BUDGET, SPEND_COLUMNS


def classify_jointly(
    combined: DataFrame | Ledgers,
    budget: features.Budget = DEFAULT_BUDGET,
    keys: Sequence[str] = ACCOUNT_KEY,
    only_open: bool = False,
) -> Ledgers:
    """Conform the output of `cleaning.union_ledgers` and add features and a category to each row.

    A DataFrame is grouped by `keys`, and `only_open` drops its accounts that have no open rows.
    `Ledgers` are used as is, so that several classifications can share one grouping.
    """
    if isinstance(combined, Ledgers):
        ledgers = combined
    else:
        ledgers = (
            _filter_open_accounts(combined, keys)
            if only_open
            else Ledgers.of(combined, keys)
        )
    return patterns.classify(
        features.build_from_conformed(ledgers.transform(cleaning.conform), budget)
    )


def open_rows(rows: Ledgers) -> Ledgers:
    """Return only the rows from open ledgers."""
    return rows.where(col("source") == CURRENT)


def _filter_open_accounts(combined_df: DataFrame, keys: Sequence[str]) -> Ledgers:
    """Return all rows of the accounts whose open ledger is not empty.

    Other accounts are filtered out at the scan, before any shuffle. If the open accounts do not fit
    an exact bitmap, fall back to a Bloom filter and remove its false positives before any further
    processing.
    """
    open_df = combined_df.where(col("source") == CURRENT)
    key_hash = xxhash64(*keys)
    if (
        matched_df := try_bitmap_join(combined_df, open_df.select(*keys), "semi")
    ) is not None:
        return Ledgers.of(matched_df, keys)
    return (
        Ledgers.of(
            screened(combined_df, key_hash, build_bloom_filter(open_df, key_hash)), keys
        )
        .annotate([], _last_source=F.max("source"))
        .where(col("_last_source") == CURRENT)
        .drop("_last_source")
    )


def open_totals(classified: Ledgers) -> DataFrame:
    """Return `n_expenses`, `budget`, spending totals and `micro_pct` for each open ledger."""
    return summaries.spend_by_category(open_rows(classified)).select(
        *classified.keys,
        col("n_rows").alias("n_expenses"),
        "budget",
        *SPEND_COLUMNS,
        "micro_pct",
    )


def history_effect(classified: Ledgers) -> DataFrame:
    """Count open rows and sum their spend, grouped by their category without and with history."""
    with_history = open_rows(classified).with_columns(joint_category=col("category"))
    without_history = patterns.classify(
        features.build_from_conformed(with_history, col("budget"))
    )
    return (
        without_history.with_columns(alone_category=col("category"))
        .aggregate(
            ["alone_category", "joint_category"],
            count("*").alias("n_rows"),
            F.sum("amount").alias("spend"),
        )
        .rows
    )
