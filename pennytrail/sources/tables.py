"""Schemas for the input tables, with batch and streaming readers.

A table called NAME is stored at `<data_dir>/NAME.parquet`, as a single file or a folder of files.
Single-user data needs no conversion: a ledger can also be read from `NAME.csv` and the model from
`saved_models.json`. Rows from these files are assigned to account 0.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from pennytrail.schema import LEDGER_COLUMNS, empty_table, require_columns
from pennytrail.sources import files, ledger_csv, model_json

logger = logging.getLogger(__name__)

BATCH_BYTES_SETTING = "spark.pennytrail.bytesPerBatch"
DEFAULT_BATCH_BYTES = 1 << 30

# Set to true to run without an `accounts` table, using the default budget for every account.
DEFAULT_BUDGETS_SETTING = "spark.pennytrail.defaultBudgets"

SINGLE_ACCOUNT = 0

_EXPENSE_SCHEMA = "expense_name STRING, amount STRING, txn_date STRING, txn_time STRING"
_LEDGER_SCHEMA = f"expense_id STRING, {_EXPENSE_SCHEMA}, frequency STRING"

SCHEMAS = {
    "accounts": "account_id BIGINT, budget STRING",
    "history_expenses": f"line_id BIGINT, account_id BIGINT, {_LEDGER_SCHEMA}",
    "current_expenses": f"line_id BIGINT, account_id BIGINT, {_LEDGER_SCHEMA}",
    "starter_expenses": f"line_id BIGINT, {_LEDGER_SCHEMA}",
    "expense_submissions": (
        "submission_id BIGINT, account_id BIGINT, submitted_at TIMESTAMP_NTZ, "
        f"received_at TIMESTAMP_NTZ, {_EXPENSE_SCHEMA}"
    ),
    "score_requests": (
        "request_id BIGINT, account_id BIGINT, requested_at TIMESTAMP_NTZ, "
        f"received_at TIMESTAMP_NTZ, {_EXPENSE_SCHEMA}, frequency STRING, budget STRING"
    ),
    "account_commands": (
        "command_id BIGINT, account_id BIGINT, issued_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ, command STRING, budget STRING"
    ),
    "saved_models": "account_id BIGINT, model_json STRING",
    "saved_cluster_sizes": "account_id BIGINT, sizes ARRAY<BIGINT>",
    "ledger_files": "file_id BIGINT, account_id BIGINT, uploaded_at TIMESTAMP_NTZ, csv_text STRING",
}

_TEXT_FORMATS = {
    "history_expenses": "csv",
    "current_expenses": "csv",
    "starter_expenses": "csv",
    "saved_models": "json",
}


def table_path(data_dir: str, name: str, extension: str = "parquet") -> str:
    """Return the path of a table in the given format."""
    return f"{data_dir}/{name}.{extension}"


def find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of an existing table, preferring Parquet, or None if it is missing."""
    formats = filter(None, ("parquet", _TEXT_FORMATS.get(name)))
    paths = (table_path(data_dir, name, extension) for extension in formats)
    return next((path for path in paths if files.exists(spark, path)), None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Missing columns are read as null.

    A missing table is read as empty, since it may have no data yet. A missing `accounts` table
    would change every budget, so it raises FileNotFoundError unless `DEFAULT_BUDGETS_SETTING` is
    enabled.
    """
    path = find_table_path(spark, data_dir, name)
    if path is None:
        if (
            name == "accounts"
            and spark.conf.get(DEFAULT_BUDGETS_SETTING, "").lower() != "true"
        ):
            raise FileNotFoundError(
                f"{data_dir} has no table accounts; set {DEFAULT_BUDGETS_SETTING} to do without"
            )
        logger.warning("%s has no table %s; reading it as empty", data_dir, name)
        return empty_table(spark, SCHEMAS[name])
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    if path.endswith(".json"):
        df = model_json.read_model_files(spark, path).fillna(SINGLE_ACCOUNT)
    else:
        df = ledger_csv.read_ledger_csv(spark, path).select(
            col("record_no").alias("line_id"),
            lit(SINGLE_ACCOUNT).cast("bigint").alias("account_id"),
            *LEDGER_COLUMNS,
        )
    return df.select(StructType.fromDDL(SCHEMAS[name]).names)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per upload from `ledger_files`, falling back to the CSV files in `data_dir`.

    A CSV file's id is a hash of its path and contents, so a modified file counts as a new upload.
    A missing folder is treated as empty.
    """
    if find_table_path(spark, data_dir, "ledger_files"):
        return read_table(spark, data_dir, "ledger_files")
    return files.read_text_files(spark, data_dir, "*.csv").select(
        xxhash64("path", "text").alias("file_id"),
        "account_id",
        col("modified_at").alias("uploaded_at"),
        col("text").alias("csv_text"),
    )


def check_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise ValueError unless each table exists and, if it is Parquet, has its declared columns."""
    for name in names:
        path = find_table_path(spark, data_dir, name)
        if path is None:
            raise ValueError(f"Input table {name} does not exist in {data_dir}")
        if path.endswith(".parquet"):
            expected_columns = StructType.fromDDL(SCHEMAS[name]).names
            require_columns(
                spark.read.parquet(path), expected_columns, f"Input table {name}"
            )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that processes each new file once, in size-limited micro-batches."""
    path = table_path(data_dir, name)
    if files.is_file(spark, path) or not files.exists(spark, path):
        # The file source requires an existing folder or a glob, so express the path as a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path)
