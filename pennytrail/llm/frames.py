"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    char_length,
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from pennytrail.llm.arrays import SLICE_BYTES, iter_text_slices
from pennytrail.sources import files, scratch
from pennytrail.sources.tables import table_path

BROADCAST_SETTING = "spark.pennytrail.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Small row groups keep tables with large values splittable and limit the size of read batches.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

# Per-row and per-field overhead of a broadcast hash table, in bytes.
_ROW_OVERHEAD, _FIELD_OVERHEAD = 64, 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning a single, possibly unsplittable file across all cores."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if files.is_file(spark, path):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def document_id() -> Column:
    """Return `doc_id` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == char_length(text), lower(text)).otherwise(
        translated
    )


def document_key() -> Column:
    """Return a document join key that works even if ids are null or shared by different texts."""
    return struct(document_id(), xxhash64(text_or_empty()).alias("text_hash"))


def digest(value: Column) -> Column:
    """Return the SHA-256 hash of a string or binary value, truncated to 16 bytes."""
    return unhex(substring(sha2(value, 256), 1, 32))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array],
    result_type: DataType | str,
    text: Column | str,
) -> Column:
    """Apply `function` to a text column as an Arrow UDF, in slices of a few megabytes.

    Individual texts are never split, and nulls are treated as empty strings. If the session has no
    Arrow batch size configured, it is set to twice the slice size.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        conf.set(_ARROW_BATCH_BYTES_SETTING, str(2 * SLICE_BYTES))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_text_slices(batch))

    # Spark would re-evaluate a deterministic UDF for every filter that references its result.
    text_udf = arrow_udf(process_batches, result_type).asNondeterministic()
    return text_udf((col(text) if isinstance(text, str) else text).cast("string"))


def checkpoint(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory and clean up upstream shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return scratch.materialize(rows, label, **PARQUET_OPTIONS)


def distil(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of `build` and delete the intermediate tables it created."""
    with freeing_shuffles(spark):
        return scratch.distil(spark, label, build, **PARQUET_OPTIONS)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each action's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def is_broadcastable(df: DataFrame, payload_bytes: Column | int = 0) -> bool:
    """Return whether a materialized table's measured size is within the broadcast threshold.

    `payload_bytes` is the size of a row's variable-length values.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    overhead = _ROW_OVERHEAD + _FIELD_OVERHEAD * len(df.columns)
    total_bytes = df.agg(
        F.sum(coalesce(lit(payload_bytes), lit(0)) + overhead)
    ).first()[0]
    return (total_bytes or 0) <= threshold


def broadcast_if_small(df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if the table `is_broadcastable`; otherwise the join shuffles."""
    return broadcast(df) if is_broadcastable(df, payload_bytes) else df


def join_lookup(
    docs: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_col: str,
    payload_bytes: Column | int = 0,
) -> DataFrame:
    """Left join the materialized `lookup_df` on `key`, adding its `value` as `output_col`.

    Unmatched rows get null.
    """
    key_col = unique_column_name(docs, "lookup")
    value_col = unique_column_name(docs, "value")
    lookup_df = broadcast_if_small(
        lookup_df.select("key", "value"), payload_bytes
    ).toDF(key_col, value_col)
    joined = docs.join(lookup_df, key == col(key_col), "left")
    return joined.withColumn(output_col, col(value_col)).drop(key_col, value_col)


def hash_sample(rows: DataFrame, count: int) -> DataFrame:
    """Return the `count` distinct rows with the smallest hashes, regardless of partitioning.

    Rows are prefiltered by an estimated sampling fraction to avoid sending `count` rows per task.
    """
    row_hash = xxhash64(*rows.columns)
    fraction = (2 * count + 100) / (
        rows.agg(approx_count_distinct(row_hash)).first()[0] or 1
    )
    return (
        rows.where(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(count)
    )


def partition_offsets(
    rows: DataFrame, partition_col: str, /, **weights: Column
) -> DataFrame:
    """Return the exclusive prefix sum of each weight, grouped and ordered by `partition_col`.

    The result has one row per shuffle partition, so it is safe to broadcast.
    """
    totals = rows.groupBy(partition_col).agg(
        *(F.sum(w).alias(name) for name, w in weights.items())
    )
    window = Window.orderBy(partition_col)
    offsets = {name: F.sum(name).over(window) - col(name) for name in weights}
    return broadcast(totals.withColumns(offsets))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for work that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
