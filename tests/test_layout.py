"""Tests for shuffles, column pruning and skew handling when a ledger holds a third of all rows."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id

from pennytrail.functions.relational import skew_aware_join
from pennytrail.operators import analysis, cleaning, features, patterns
from pennytrail.operators.clustering import cells
from pennytrail.operators.clustering.points import FeatureSpace
from pennytrail.operators.ledgers import TASK_ROWS_SETTING, Ledgers
from pennytrail.plans import audits, categories, ledgers
from pennytrail.sources.scratch import materialize
from tests.support import to_pandas, settings

ROWS = 30_000

# Spark's AQE skew thresholds, scaled down from hundreds of megabytes to fit the test tables.
SMALL_CLUSTER = {
    TASK_ROWS_SETTING: 1000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return expenses where account 0 holds a third of the rows, all with one name and month."""
    df = spark.range(ROWS, numPartitions=8).selectExpr(
        "id AS line_id",
        "IF(id % 3 = 0, 0, 1 + id % 499) AS account_id",
        "'tea' AS expense_name",
        "pmod(hash(id), 100000) / 100D - 50 AS amount",
        "'2025-03-01' AS txn_date",
        "'10:00' AS txn_time",
    )
    return materialize(df, "skewed")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_rows(df):
    partition_ids = to_pandas(df.withColumn("task", spark_partition_id()))["task"]
    return partition_ids.value_counts().max()


@pytest.mark.parametrize(
    "job",
    [
        categories.spend_summary,
        categories.budget_sensitivity,
        categories.history_effect,
        categories.top_micro_expenses,
        ledgers.ledger_quality_report,
        audits.first_per_name,
        audits.cluster_category_counts,
    ],
)
def test_regular_ledgers_are_shuffled_once_and_stay_in_the_jvm(spark, small_dir, job):
    plan = get_executed_plan(job(spark, small_dir))
    # Joining the saved models to the ledger rows adds one shuffle on the model side.
    assert len(re.findall(r"\bExchange ", plan)) == 1 + ("saved_models" in plan)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_unused_columns_are_pruned(spark, small_dir):
    plan = get_executed_plan(categories.spend_summary(spark, small_dir))
    assert "expense_name" in plan
    assert not re.search("txn_time|expense_id|line_id", plan)


def test_oversized_ledger_is_split_across_partitions(spark, skewed):
    with settings(spark, SMALL_CLUSTER):
        feature_ledgers = features.build_from_raw(Ledgers.of(skewed))
        assert feature_ledgers.oversized.count() == ROWS / 3
        assert get_max_partition_rows(feature_ledgers.rows) < ROWS / 6
        assert (
            get_max_partition_rows(patterns.classify(feature_ledgers).rows) < ROWS / 6
        )


def test_join_with_aggregate_on_same_keys_splits_skewed_partitions(spark, skewed):
    with settings(spark, SMALL_CLUSTER):
        joined_df = skew_aware_join(
            skewed, skewed.groupBy("account_id").count(), ["account_id"], "left"
        )
        assert joined_df.toArrow().num_rows == ROWS
        assert "skew=true" in get_executed_plan(joined_df)


def test_oversized_ledger_row_numbering_uses_range_partitioning(spark, skewed):
    with settings(spark, SMALL_CLUSTER):
        sort_keys = ["amount", "line_id"]
        result_df = (
            Ledgers.of(skewed).numbered("place", sort_keys, only=col("amount") > 0).rows
        )
        result_pdf = to_pandas(result_df).sort_values(sort_keys)
        assert get_max_partition_rows(result_df) < ROWS / 5
    positive_pdf = result_pdf[result_pdf["amount"] > 0]
    assert list(positive_pdf["place"]) == list(
        positive_pdf.groupby("account_id").cumcount() + 1
    )
    assert (len(result_pdf), result_pdf["place"].count()) == (ROWS, len(positive_pdf))


@pytest.mark.parametrize("keys", [("account_id",), ("txn_date", "account_id"), ()])
def test_percentiles_are_exact_for_ledgers_of_any_size(spark, skewed, keys):
    fractions = [0.0, 0.35, 0.5, 0.999, 1.0]
    with settings(spark, SMALL_CLUSTER):
        percentile_rows = (
            Ledgers.of(skewed, keys).percentiles({"amount": fractions}).collect()
        )
    input_pdf = to_pandas(skewed)
    assert len(percentile_rows) == (500 if keys else 1)
    for row in percentile_rows:
        ledger_pdf = (
            input_pdf[input_pdf["account_id"] == row["account_id"]]
            if keys
            else input_pdf
        )
        assert row["amount_percentiles"] == pytest.approx(
            np.quantile(ledger_pdf["amount"], fractions)
        )


def test_points_are_distributed_and_total_weight_is_preserved_with_many_duplicates(
    spark, skewed
):
    capped_df = skewed.withColumn("amount", least("amount", lit(400.0)))
    with settings(spark, SMALL_CLUSTER):
        points_df = (
            FeatureSpace(["account_id"], ["amount"])
            .scatter(Ledgers.of(capped_df).oversized)
            .table
        )
        grids_df = cells.select_finest_grids(
            cells.grid_sizes(points_df, ["ledger"], 1, 700), ["ledger"], 700
        )
        weights = to_pandas(cells.aggregate_cells(points_df, grids_df, ["ledger"], 1))[
            "weight"
        ]
        assert get_max_partition_rows(points_df) < ROWS / 6
    assert len(weights) <= SMALL_CLUSTER[TASK_ROWS_SETTING]
    assert weights.sum() == ROWS / 3


def test_accounts_without_open_rows_are_filtered_before_shuffle(
    spark, skewed, monkeypatch
):
    shuffle_inputs, original_of = [], Ledgers.of
    monkeypatch.setattr(
        Ledgers, "of", lambda df, by: shuffle_inputs.append(df) or original_of(df, by)
    )
    combined_df = cleaning.union_ledgers(
        skewed, skewed.where("account_id BETWEEN 1 AND 40")
    )
    with settings(spark, SMALL_CLUSTER):
        n_rows = analysis.classify_jointly(combined_df, only_open=True).rows.count()
        assert (
            shuffle_inputs[0].count()
            == n_rows
            == combined_df.where("account_id BETWEEN 1 AND 40").count()
        )
        assert not re.search(
            "SortMergeJoin|ShuffledHashJoin", get_executed_plan(shuffle_inputs[0])
        )
