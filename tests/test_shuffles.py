"""Test that plans avoid unnecessary shuffles and keep partitions small enough for one task."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from pennytrail.functions import relational
from pennytrail.operators.clustering import KMeans
from pennytrail.operators.ledgers import Ledgers
from pennytrail.sources.store import Store
from tests.support import SMALL_BUCKETS, create_df, settings, values

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


def count_shuffles_with_column(df, column):
    """Count the shuffle exchanges in the physical plan whose input includes `column`."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sum(
        f"{column}#" in line for line in re.findall(r"\d\) Exchange\s+Input .*", plan)
    )


@pytest.mark.parametrize("most_words", [0, relational.BITMAP_WORDS])
@pytest.mark.parametrize(
    "wanted", [[], [None, -64, 63, 63, 2**63 - 1], [0, -1, 65, -(2**63)]]
)
def test_semi_and_anti_joins_are_exact_with_and_without_broadcast(
    spark, wanted, most_words
):
    keys = [None, None, -(2**63), -65, -64, -1, 0, 0, 1, 63, 64, 2**60, 2**63 - 1]
    df = create_df(spark, "line_id BIGINT, key BIGINT", enumerate(keys))
    filter_keys_df = create_df(spark, "key BIGINT", zip(wanted))
    with mock.patch.object(relational, "BITMAP_WORDS", most_words):
        matched_df, unmatched_df = (
            relational.semi_or_anti_join(df, filter_keys_df, how)
            for how in ("semi", "anti")
        )
    assert values(matched_df, "key") == [key for key in keys if key in wanted]
    assert values(unmatched_df, "key") == [key for key in keys if key not in wanted]


def test_reading_store_by_account_does_not_shuffle_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path / "ledger"), ["account_id"])
    with settings(spark, SMALL_BUCKETS | NO_BROADCASTS):
        store.replace(
            spark.range(600).selectExpr("id % 200 AS account_id", "id AS line_id")
        )
        df = store.read(spark.range(5).toDF("account_id"))
        assert (
            count_shuffles_with_column(df, "line_id")
            == 0
            < count_shuffles_with_column(df.repartition(2), "line_id")
        )
        assert values(df, "line_id") == [
            line_id for line_id in range(600) if line_id % 200 < 5
        ]


def test_filtering_history_by_account_does_not_shuffle_rows(spark):
    history_df = spark.range(600).selectExpr("id % 200 AS account_id", "id AS line_id")
    with settings(spark, NO_BROADCASTS):
        df = relational.of_accounts(
            history_df, spark.range(9).selectExpr("id % 3 AS account_id")
        )
        assert count_shuffles_with_column(df, "line_id") == 0
        assert values(df, "line_id") == [
            line_id for line_id in range(600) if line_id % 200 < 3
        ]


@pytest.mark.parametrize("n_rows", [20_000, 60_000])
def test_regular_ledger_partition_size_does_not_grow_with_table(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "id DIV 4 AS account_id", "double(id) AS amount"
    )
    with settings(spark, {relational.PARTITION_ROWS_SETTING: 1000}):
        ledgers = Ledgers.of(df)
        assert (
            count_shuffles_with_column(KMeans(("amount",), k=2).plan(ledgers), "amount")
            == 1
        )
    partition_sizes = values(
        ledgers.rows.groupBy(spark_partition_id()).count(), "count", "count"
    )
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < 1500
