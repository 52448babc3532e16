"""Tests for Hilbert curve indexing and sharding."""

import itertools
import zlib

import numpy as np
import pytest

from pennytrail.llm import jobs
from pennytrail.llm.sharding import file_bounds, hilbert_index, write_shards
from tests.llm.corpus import assert_colliding_columns_preserved, with_colliding_columns
from tests.support import create_df, to_pandas, records, read_sample_table

SCHEMA = "doc_id BIGINT, text STRING, x DOUBLE, name STRING"


def assert_contiguous_slots(pdf):
    for _, shard in pdf.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_grid_shards_are_square_and_allow_pruning_on_either_column(spark, tmp_path):
    grid = itertools.product(range(16), repeat=2)
    df = create_df(
        spark,
        SCHEMA,
        [(16 * x + y, "", 2.0**x, f"same prefix {y:02}") for x, y in grid],
    )
    sharded_df = write_shards(df, f"{tmp_path}/shards", ["x", "name"], 16, bits=4)
    actual = to_pandas(sharded_df).sort_values(["shard", "slot"])
    coordinates = np.column_stack(np.divmod(actual["doc_id"], 16))
    assert (np.abs(np.diff(coordinates, axis=0)).sum(axis=1) == 1).all()
    bounds_df = file_bounds(sharded_df, ["x", "name"])
    for predicate in (
        "32 BETWEEN x.min AND x.max",
        "'same prefix 09' BETWEEN name.min AND name.max",
    ):
        assert bounds_df.where(predicate).select("shard").distinct().count() == 4


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_shards_are_balanced_with_nulls_skew_and_duplicates(spark, tmp_path, balance):
    rows = [(n, "é" * n, float(n % 7), "hot" if n % 3 else None) for n in range(200)]
    rows += [(5, "copy", 1.0, "hot")] * 100 + [
        (None, None, None, None),
        (7, "a" * 9000, np.nan, ""),
    ]
    df = with_colliding_columns(create_df(spark, SCHEMA, rows)).selectExpr(
        "*", "'old' AS Shard", "-1 AS slot"
    )
    sharded_df = write_shards(df, f"{tmp_path}/shards", ["x", "name"], 7, balance)
    actual = to_pandas(sharded_df)
    assert sorted(actual["text"].fillna("")) == sorted(
        text or "" for _, text, _, _ in rows
    )
    assert_contiguous_slots(actual)
    assert_colliding_columns_preserved(records(sharded_df))
    weights = (
        actual["text"]
        .fillna("")
        .map(lambda text: len(text.encode()) + 8 if balance == "bytes" else 1)
    )
    totals = weights.groupby(actual["shard"]).sum()
    assert (totals - weights.sum() / 7).abs().max() < weights.max()


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, tmp_path, count):
    df = create_df(spark, SCHEMA, [(n, "a", 1.0, "b") for n in range(count)])
    actual = write_shards(df, f"{tmp_path}/shards", ["x", "name"], 24).collect()
    assert len({row["shard"] for row in actual}) == len(actual) == count


def test_hilbert_shards_job_reports_checksum_and_size_per_document(spark, sample_dir):
    actual = to_pandas(jobs.hilbert_shards(spark, sample_dir)).sort_values("doc_id")
    texts = (
        read_sample_table(sample_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    assert list(actual["text_crc32"]) == [zlib.crc32(text.encode()) for text in texts]
    assert list(actual["size"]) == [len(text.encode()) + 8 for text in texts]
    assert np.ptp(np.bincount(actual["shard"], minlength=24)) <= 1
    assert_contiguous_slots(actual)


def test_shards_and_slots_follow_hilbert_order_of_quantile_cells(spark, tmp_path):
    samples = np.random.default_rng(6).geometric(0.1, (500, 2))
    rows = [
        (n, "é" * 10**6 * (n == 0), float(x), f"{y:03}")
        for n, (x, y) in enumerate(samples)
    ]
    midranks = (
        (samples[:, None] > samples).mean(axis=1)
        + (samples[:, None] >= samples).mean(axis=1)
    ) / 2
    hilbert_keys = hilbert_index((16 * midranks).astype(int), 4)
    sharded_df = write_shards(
        create_df(spark, SCHEMA, rows), f"{tmp_path}/out", ["x", "name"], 5, bits=4
    )
    actual = to_pandas(sharded_df).sort_values(["shard", "slot"])
    assert list(hilbert_keys[actual["doc_id"]]) == sorted(hilbert_keys)
    assert list(100 * actual["shard"] + actual["slot"]) == list(range(500))
    assert actual["text"].str.len().max() == 10**6
