"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, sanitise and tokenize.

Each stage takes the SparkSession, the previous stage's output and the input data directory. All
stages except the last preserve the input columns. See each stage's operator for how it handles null
ids, null or empty text, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from functools import partial, wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, sha2, when, xxhash64

from pennytrail.llm import bpe
from pennytrail.llm.decontamination import ContainmentSearch
from pennytrail.llm.frames import distil, read_table, unique_column_name
from pennytrail.llm.jaccard_join import JaccardJoin
from pennytrail.llm.jobs import WORD_TOKENIZER
from pennytrail.llm.sanitisation import Sanitiser
from pennytrail.llm.toxicity import ToxicityTrainer, drop_toxic
from pennytrail.sources.scratch import release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on `labels`. No-op without labels."""
    return drop_toxic(
        docs, ToxicityTrainer().fit(docs, read_table(spark, data_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return JaccardJoin().deduplicate(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return ContainmentSearch().decontaminate(
        docs, read_table(spark, data_dir, "benchmark")
    )


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask identifiers and terms that disclose them, updating `n_chars` where the text changes."""
    original_hash_col = unique_column_name(docs, "before")
    sanitised_df = Sanitiser().sanitise(
        docs.withColumn(original_hash_col, xxhash64("text"))
    )
    if "n_chars" in docs.columns:
        is_changed = xxhash64("text") != col(original_hash_col)
        n_chars = when(is_changed, char_length("text")).otherwise(col("n_chars"))
        sanitised_df = sanitised_df.withColumn("n_chars", n_chars)
    return sanitised_df.drop(original_hash_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `decoded_sha256` (a hash of the decoded text).

    Existing columns with these names are overwritten. All other columns pass through.
    """
    temp_names = {
        name: unique_column_name(docs, "decoded")
        for name in docs.columns
        if name.lower() == "decoded"
    }
    encoded_df = bpe.encode(
        docs.withColumnsRenamed(temp_names), WORD_TOKENIZER, decoded=True
    )
    hashed_df = encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop(
        "decoded"
    )
    return hashed_df.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


def _with_driver_gc(stage: Stage) -> Stage:
    """Wrap a stage with garbage collection so driver memory does not accumulate across stages.

    Spark cleans up a broadcast table only after a GC finds it unreferenced, and on its own triggers
    a GC only every 30 minutes. The GC after a stage starts the cleanup, and the GC before the next
    stage reclaims the memory.
    """

    def collect_garbage(spark: SparkSession) -> None:
        gc.collect()
        pa.default_memory_pool().release_unused()
        spark._jvm.System.gc()

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        collect_garbage(spark)
        result_df = stage(spark, docs, data_dir)
        collect_garbage(spark)
        return result_df

    return wrapper


STAGES = [
    ("toxicity", _with_driver_gc(remove_toxic)),
    ("near_duplicates", _with_driver_gc(remove_near_duplicates)),
    ("decontamination", _with_driver_gc(remove_benchmark_leaks)),
    ("personal_data", _with_driver_gc(sanitise_personal_data)),
    ("tokens", _with_driver_gc(encode_tokens)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = source_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_df = docs
        docs = distil(spark, name, partial(stage, spark, docs, sf_dir))
        if previous_df is not source_df:
            release(previous_df)
    return docs
