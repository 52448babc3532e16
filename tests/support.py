"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import importlib.util
import math
import uuid
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pennytrail.operators.ledgers import LISTED_LEDGERS_SETTING, TASK_ROWS_SETTING
from pennytrail.sources.store import BUCKET_BYTES_SETTING, Store
from pennytrail.sources.tables import SCHEMAS, table_path

LAYOUTS = {
    "regular": {},
    "oversized": {TASK_ROWS_SETTING: 2},
    # Split only the largest accounts in the sample tables and edge-case tables, respectively.
    "few_split": {TASK_ROWS_SETTING: 900},
    "hot_split": {TASK_ROWS_SETTING: 60},
    "many_split": {
        TASK_ROWS_SETTING: 10,
        LISTED_LEDGERS_SETTING: 2,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    },
}

# Small enough that stores built from the sample tables span multiple buckets.
SMALL_BUCKETS = {BUCKET_BYTES_SETTING: 3000}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from a DDL schema and in-memory rows."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def append_input_files(
    data_dir: Path, **tables: Iterable[tuple | dict] | pa.Table
) -> str:
    """Append one Parquet file to each named input table."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        table = (
            rows
            if isinstance(rows, pa.Table)
            else create_arrow_table(SCHEMAS[name], rows)
        )
        # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
        pq.write_table(table, table_dir / "_incoming")
        (table_dir / "_incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def query_to_pandas(data_dir: str, subquery: str) -> pd.DataFrame:
    """Run a DuckDB subquery and return the result as a pandas DataFrame."""
    return run_sql(data_dir, f"FROM {subquery}").to_pandas()


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dicts."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def stored(spark: SparkSession, output_dir: Path, name: str) -> DataFrame:
    """Read the named store from a job's output directory."""
    return Store(spark, f"{output_dir}/{name}").read()


def values(df: DataFrame, column: str, order_by: str = "line_id") -> list:
    """Collect the values of `column`, sorted by the `order_by` column."""
    return [row[column] for row in sorted(records(df), key=lambda row: row[order_by])]


def is_close(left: object, right: object) -> bool:
    """Compare nested values recursively, with a tolerance of 1e-9 for floats."""
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            is_close(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(is_close, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order."""

    def sort_key(row: dict) -> tuple[str, str]:
        exact = [
            value
            for value in row.values()
            if not isinstance(value, float | list | None)
        ]
        return repr(exact), repr(
            [f"{v:.6g}" for v in row.values() if isinstance(v, float)]
        )

    actual_rows, expected_rows = (
        sorted(records(table), key=sort_key) for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=True)
        if not is_close(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"


def read_sample_table(data_dir: str, name: str) -> pa.Table:
    """Read the named sample table as an Arrow table."""
    return pq.read_table(table_path(data_dir, name))


@contextmanager
def stop_before_writing(store_name: str):
    """Simulate a partial write to the named store and assert that the enclosed job fails."""
    original_write = Store._write

    def write_or_fail(store: Store, *args):
        if not store.path.endswith(f"/{store_name}"):
            return original_write(store, *args)
        with mock.patch.object(args[0], "save", _simulate_partial_write):
            return original_write(store, *args)

    with (
        mock.patch.object(Store, "_write", write_or_fail),
        pytest.raises(Exception, match="stopped"),
    ):
        yield


def _simulate_partial_write(path: str) -> None:
    Path(path).mkdir(parents=True)
    # Intentionally invalid Parquet content to simulate a truncated file.
    (Path(path) / "part-00000.parquet").write_text("cut off")
    raise RuntimeError("stopped")


def get_job_sql_definitions(jobs: Mapping) -> dict[str, str]:
    """Return SQL definitions keyed by job name, skipping jobs without one."""
    queries = {}
    for name, job in jobs.items():
        module = f"{job.__module__}_sql"
        if importlib.util.find_spec(module):
            queries[name] = getattr(importlib.import_module(module), name.upper(), None)
    return {name: query for name, query in queries.items() if query}
