"""Bloom filters stored as small tables, to prune rows before a shuffle join with a large table.

A filter has no false negatives, and few false positives up to several million members. Beyond that
the false positive rate rises, but its size stays bounded. Always follow it with an exact check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
)

# A Bloom filter has at most this many rows of two longs, so it is always safe to broadcast.
BLOOM_FILTER_WORDS = 1 << 19


def build_bloom_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter from the 64-bit `key_hash` of each row."""
    grouped = df.groupBy(_word(key_hash).alias("_screen_word"))
    return grouped.agg(bit_or(_bits(key_hash)).alias("_screen_bits"))


def screened(df: DataFrame, key_hash: Column, bloom_filter: DataFrame) -> DataFrame:
    """Keep rows whose hash may be in the Bloom filter, without shuffling them."""
    # A semi join would be pushed below the projection and recompute the hash at every reference.
    row_hash = col("_screen_hash")
    all_bits_set = bitwise_not("_screen_bits").bitwiseAND(_bits(row_hash)) == 0
    return (
        df.withColumn("_screen_hash", key_hash)
        .join(
            broadcast(bloom_filter),
            (_word(row_hash) == col("_screen_word")) & all_bits_set,
        )
        .drop("_screen_hash", *bloom_filter.columns)
    )


def _word(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(BLOOM_FILTER_WORDS - 1)


def _bits(key_hash: Column) -> Column:
    # Shifting a long uses only the lowest six bits of the shift amount.
    one = lit(1).cast("bigint")
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, shiftright(key_hash, offset).cast("int"))
        for offset in (40, 48, 56)
    )
    return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
