"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A table used in multiple passes is written once as Parquet. It then survives executor loss, supports
column pruning, and has size statistics that Spark uses to decide whether to broadcast it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pennytrail.sources.files import ExclusiveFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Each row group is read by one task. Small row groups keep reads parallel even with few files.
ROW_GROUP_BYTES = 2 << 20

# Writer options for megabyte-scale rows. Checking the size after each row keeps read batches small.
LONG_ROW_OPTIONS = {"parquet.page.size.row.check.min": "1"}

# Writer options for tables read in a single full scan, where these features only add overhead.
PLAIN_ENCODING_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

_scope: ContextVar[ExclusiveFolder | None] = ContextVar("scratch_scope", default=None)
_materialized: WeakKeyDictionary[DataFrame, ExclusiveFolder] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (`spark.checkpoint.dir`), falling back to the warehouse folder.

    Raises ValueError on a cluster if the fallback is on the driver's local disk.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:") and not spark.conf.get("spark.master").startswith(
            "local"
        ):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` or the process exits."""
    folder = _scope.get() or _session_folder(spark, get_shared_root(spark))
    return f"{folder.path}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write `rows` to Parquet and read them back to truncate lineage, unless already materialized.

    The result is bound to `spark`, which defaults to the input's session. `options` are passed to
    the Parquet writer.
    """
    if rows in _materialized:
        return rows
    spark = spark or rows.sparkSession
    return _write(
        rows, spark, ExclusiveFolder(spark, new_scratch_path(spark, label)), options
    )


def distil(
    spark: SparkSession, label: str, build: Callable[[], DataFrame], **options: str
) -> DataFrame:
    """Materialize the result of `build` and delete any intermediate tables it created."""
    folder = ExclusiveFolder(spark, new_scratch_path(spark, label))
    with scratch_scope(spark):
        return _write(build(), spark, folder, options)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames that will not be read again."""
    for df in dfs:
        _materialized.pop(df).remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created within this context on exit."""
    folder = ExclusiveFolder(spark, new_scratch_path(spark, "scope"))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _write(
    rows: DataFrame,
    spark: SparkSession,
    folder: ExclusiveFolder,
    options: dict[str, str],
) -> DataFrame:
    options = {"parquet.block.size": str(ROW_GROUP_BYTES), **options}
    rows.write.options(**options).mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized[materialized_df] = folder
    return materialized_df


@cache
def _session_folder(spark: SparkSession, root: str) -> ExclusiveFolder:
    return ExclusiveFolder(spark, f"{root}/pennytrail-{uuid.uuid4().hex}").until_exit()
