"""Spark session defaults and temporary configuration overrides."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# These settings do not affect results; the jobs run on any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single job can generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression quadruples plan building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SORTED_GROUPS_SETTING = "spark.sql.execution.replaceHashWithSortAgg"

# A Python worker's peak memory is about three batches, and Spark's default limit is 64 MB each.
SMALL_BATCH_BYTES = 8 << 20

_lock = Lock()
_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("pennytrail")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python workers to `SMALL_BATCH_BYTES`."""
    return _override_setting(spark, ARROW_BATCH_SETTING, SMALL_BATCH_BYTES)


def use_sorted_aggregation(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable single-pass aggregation of rows already sorted by their grouping key.

    Without this, Spark sorts the rows twice more to collect them into lists.
    """
    return _override_setting(spark, SORTED_GROUPS_SETTING, True)


@contextmanager
def _override_setting(
    spark: SparkSession, name: str, value: int | bool
) -> Iterator[None]:
    """Override a setting, restoring it when the last overlapping context exits. Thread-safe."""
    key = spark, name
    with _lock:
        if not _override_counts[key]:
            _original_values[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _override_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            if ref_count := _override_counts.pop(key) - 1:
                _override_counts[key] = ref_count
            elif (original_value := _original_values.pop(key)) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)
