"""Repartition, filter and join helpers that keep query plans efficient and handle data skew."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from pennytrail.schema import ACCOUNT_KEY

PARTITION_ROWS_SETTING = "spark.pennytrail.partitionRows"
DEFAULT_PARTITION_ROWS = 400_000

# Broadcast threshold for a bitmap of integer keys, in rows of two longs each.
BITMAP_WORDS = 1 << 20

# Sentinel word index for null keys. No long shifted right by six bits can collide with it.
_NULL_WORD = 1 << 60


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def spread(rows: DataFrame, keys: Sequence[str], n_rows: int = 0) -> DataFrame:
    """Repartition by key across all cores, before work that is expensive for its input size.

    If `n_rows` is given, the partition count scales with it to keep partition size bounded.
    """
    spark = rows.sparkSession
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_required = n_rows / int(
        spark.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS))
    )
    if n_required > min(n_partitions, cores):
        # Use at least the session's shuffle partition count, or a later join would reshuffle.
        return rows.repartition(
            max(n_partitions, cores * math.ceil(n_required / cores)), *keys
        )
    if n_partitions <= cores:
        # An explicit count stops AQE from coalescing partitions and leaving cores idle.
        return rows.repartition(n_partitions, *keys)
    return rows.repartition(*keys)


def where_derived(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Predicate pushdown moves a plain filter toward the scan and inlines the full expression for
    every column reference. A generator that emits zero or one rows is not pushed down.
    """
    return rows.withColumn("_kept", explode(when(condition, array(lit(0))))).drop(
        "_kept"
    )


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    key: Column | None = None,
) -> DataFrame:
    """Perform a null-safe join whose skewed partitions AQE can always split.

    Spark splits a skewed join only if both sides are shuffled for it and no downstream operator
    relies on its partitioning. A temporary join key guarantees both. Pass `key` to use a cheaper
    expression than the struct of `keys`; it must distinguish the same key values.
    """
    key = struct(*keys) if key is None else key
    return (
        rows.withColumn("_join_key", key)
        .join(table.withColumn("_join_key", key).drop(*keys), "_join_key", how)
        .drop("_join_key")
    )


def semi_or_anti_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe `semi` or `anti` join on all columns of `keys`.

    Spark does not know the key cardinality until it has also shuffled `rows`. A single integer key
    column is therefore encoded as an exact bitmap and counted eagerly. If the bitmap is small
    enough to broadcast, `rows` is not shuffled.
    """
    if (filtered_df := try_bitmap_join(rows, keys, how)) is not None:
        return filtered_df
    return skew_aware_join(rows, keys.distinct(), keys.columns, how)


def try_bitmap_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame | None:
    """Run `semi_or_anti_join` with a broadcast bitmap, or return None if `rows` needs a shuffle."""
    key_col, *other_cols = keys.columns
    is_integral = (
        isinstance(df.schema[key_col].dataType, IntegralType) for df in (rows, keys)
    )
    if not other_cols and all(is_integral):
        key = col(key_col).cast("bigint")
        one = lit(1).cast("bigint")
        word_index = coalesce(shiftright(key, 6), lit(_NULL_WORD))
        mask = coalesce(
            call_function("shiftleft", one, key.bitwiseAND(63).cast("int")), one
        )
        bitmap_df = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        if bitmap_df.count() <= BITMAP_WORDS:
            is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) != 0)
            return rows.join(broadcast(bitmap_df), is_set, how)
    return None


def of_accounts(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Filter `rows` to the accounts present in `others`."""
    return semi_or_anti_join(rows, others.select(*ACCOUNT_KEY), "semi")


def aggregate_by_account(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Group by account and compute the named aggregates."""
    return rows.groupBy(*ACCOUNT_KEY).agg(*named(aggregates))


def combine_account_tables(*tables: DataFrame) -> DataFrame:
    """Full outer join tables on the account key. Each must have at most one row per account."""
    return reduce(
        lambda left, right: left.join(right, list(ACCOUNT_KEY), "full"), tables
    )
