"""Sharding by Hilbert curve clustering over multiple metadata columns.

Rows that are close on the curve are close in every column, so each file covers a small bounding box
of values. Readers can then use min/max statistics for data skipping on any of these columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    call_function,
    col,
    count,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    shiftright,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from pennytrail.llm.arrays import lengths_to_offsets
from pennytrail.llm.frames import (
    PARQUET_OPTIONS,
    checkpoint,
    document_key,
    partition_offsets,
    unique_column_name,
    text_or_empty,
)
from pennytrail.operators.ranking import with_running_total
from pennytrail.sources.scratch import scratch_scope

# Fixed size counted for each row in addition to its text.
ROW_OVERHEAD_BYTES = 8

# The low bits of `monotonically_increasing_id` hold the row index, the high bits the partition ID.
_ROW_BITS = 33


def row_size() -> Column:
    """Return the text size in UTF-8 bytes (0 for null) plus `ROW_OVERHEAD_BYTES`."""
    return octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES


def write_shards(
    docs: DataFrame,
    path: str,
    dimensions: Sequence[str],
    n_shards: int,
    balance: Literal["rows", "bytes"] = "rows",
    bits: int = 8,
) -> DataFrame:
    """Write all rows to the new directory `path` in Hilbert order, and return them as read back.

    Each of the `dimensions` is quantised into `2**bits` cells by exact quantiles, nulls first. Rows
    get a `shard`, the output partition column, and a `slot`, their consecutive index within that
    shard. Both overwrite existing columns of the same names.

    When balanced by `rows`, shard row counts differ by at most one. When balanced by `bytes`, each
    shard's total `row_size` differs from the mean by at most the size of the largest row. Ties on
    the curve are broken by ID and text. Shard boundaries may fall anywhere, even between duplicate
    rows, so a hot key cannot skew a shard. Some shards are empty if the input is empty or has fewer
    rows than shards. Texts are never split across shards.
    """
    if n_shards < 1 or balance not in ("rows", "bytes"):
        raise ValueError("There must be at least one shard, balanced by rows or bytes")
    if not 0 < len(dimensions) * bits < 64 or bits > 12:
        raise ValueError(
            "The dimensions may have up to 12 bits each, and 1 to 63 together"
        )
    order_col, partition_col, offset_col = (
        unique_column_name(docs, stem) for stem in ("order", "run", "before")
    )
    weight = lit(1).cast("bigint") if balance == "rows" else row_size()
    with scratch_scope(docs.sparkSession):
        # Salt with the source partition ID so even identical rows can span range partitions.
        sort_key = struct(
            curve_index(docs, dimensions, bits), document_key(), spark_partition_id()
        )
        ordered = docs.withColumn(order_col, sort_key).repartitionByRange(order_col)
        ordered = ordered.sortWithinPartitions(order_col)
        ordered = ordered.withColumn(order_col, monotonically_increasing_id())
        local_offset = (
            _row_index_in_partition(order_col)
            if balance == "rows"
            else _partition_prefix_sum(weight)
        )
        ordered = ordered.withColumns(
            {partition_col: shiftright(order_col, _ROW_BITS), offset_col: local_offset}
        )
        ordered = checkpoint(ordered, "ordered")
        sharded = _assign_shards(
            ordered, order_col, partition_col, offset_col, weight, n_shards
        ).drop(order_col, partition_col, offset_col)
        writer = sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        )
        writer.options(**PARQUET_OPTIONS).parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def file_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return `shard`, `n_rows` and each dimension's `min` and `max` per `write_shards` file."""
    bounds = (
        struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    path = sharded.metadataColumn("_metadata")["file_path"].alias("path")
    return sharded.groupBy("shard", path).agg(count("*").alias("n_rows"), *bounds)


def curve_index(docs: DataFrame, dimensions: Sequence[str], bits: int) -> Column:
    """Return the Hilbert index of each row's quantised dimensions."""

    def encode_cells(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(cells.flatten().to_numpy().reshape(len(cells), -1), bits)
        )

    return arrow_udf(encode_cells, "bigint")(
        array(*_quantise_dimensions(docs, dimensions, bits))
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_bit_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
    # The interleaved bits are the Gray code of the index.
    index = np.zeros(len(cells), dtype=np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> bit)) & 1)
    return index


def _quantise_dimensions(
    docs: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Bucket each dimension into quantile cells, using each value's midrank among all rows."""

    def isolate_dimension(axis: int) -> Column:
        values = (when(lit(i == axis), col(name)) for i, name in enumerate(dimensions))
        return struct(*values)

    values = array(*map(isolate_dimension, range(len(dimensions))))
    grouped = docs.select(posexplode(values).alias("axis", "value")).groupBy(
        "axis", "value"
    )
    ranks = with_running_total(grouped.count(), ["axis"], ["value"], col("count"))
    quantile = (col("running") - col("count") / 2) / col("total")
    cells = ranks.groupBy("axis", floor(quantile * 2**bits).alias("cell"))
    # Safe to collect: at most one row for each cell of each dimension.
    edges = sorted(
        cells.agg(F.min("value").alias("lowest")).collect(), key=lambda edge: edge.cell
    )

    def find_cell(axis: int, name: str) -> Column:
        axis_edges = [edge for edge in edges if edge.axis == axis]
        lower_bounds = lit([edge.lowest[axis] for edge in axis_edges])
        lower_bounds = lower_bounds.cast(
            ArrayType(docs.select(name).schema[0].dataType)
        )

        def bisect_step(idx: Column, step: Column) -> Column:
            return when(
                get(lower_bounds, idx + step) <= col(name), idx + step
            ).otherwise(idx)

        steps = lit([1 << bit for bit in reversed(range(bits))])
        cell_ids = lit([edge.cell for edge in axis_edges]).cast("array<int>")
        return get(cell_ids, aggregate(steps, lit(0), bisect_step))

    return [find_cell(axis, name) for axis, name in enumerate(dimensions)]


def _row_index_in_partition(order_col: str) -> Column:
    return col(order_col) % (1 << _ROW_BITS)


def _partition_prefix_sum(weight: Column) -> Column:
    """Sum `weight` over the preceding rows of the partition, avoiding a window's shuffle."""

    def accumulate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for batch in batches:
            sums = total + lengths_to_offsets(batch.to_numpy())
            total = sums[-1]
            yield pa.array(sums[:-1])

    return arrow_udf(accumulate, "bigint").asNondeterministic()(weight)


def _assign_shards(
    ordered: DataFrame,
    order_col: str,
    partition_col: str,
    offset_col: str,
    weight: Column,
    n_shards: int,
) -> DataFrame:
    """Add `shard` and `slot` to sorted rows by joining per-partition and per-shard offsets."""
    sizes = ordered.select(
        col(partition_col).alias("run"),
        _row_index_in_partition(order_col).alias("row"),
        col(offset_col).alias("before"),
        weight.alias("weight"),
    )
    total_weight = sizes.agg(F.sum("weight")).first()[0] or 1
    base_col = unique_column_name(ordered, "shift")
    shard_start_col = unique_column_name(ordered, "first")
    base_offsets = partition_offsets(sizes, "run", rows=lit(1), weight=col("weight"))
    base_offsets = base_offsets.select(
        col("run").alias(partition_col), struct("rows", "weight").alias(base_col)
    )
    global_offset = (col(base_col)["weight"] + col(offset_col)).cast("decimal(20)")
    row_idx = col(base_col)["rows"] + _row_index_in_partition(order_col)
    shard = call_function("div", global_offset * n_shards, lit(total_weight)).cast(
        "int"
    )
    sharded = ordered.join(base_offsets, partition_col).withColumn("shard", shard)
    shard_starts = broadcast(
        sharded.groupBy("shard").agg(F.min(row_idx).alias(shard_start_col))
    )
    sharded = sharded.join(shard_starts, "shard").withColumn(
        "slot", row_idx - col(shard_start_col)
    )
    return sharded.drop(base_col, shard_start_col)
