"""Tests that the analysis avoids redundant passes over the data."""

import re
from unittest import mock

import pytest

from pennytrail import session
from pennytrail.functions import relational
from pennytrail.functions.money import spend_aggregates
from pennytrail.operators import analysis, cleaning
from pennytrail.operators.clustering import AUTO_K, kmeans
from tests.support import create_df, values


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stacked(spark):
    """Return synthetic expenses for ten accounts; the first three have current-ledger rows."""
    df = spark.range(200).selectExpr(
        "id AS line_id",
        "id % 10 AS account_id",
        "'tea' AS expense_name",
        "id * id % 37 AS amount",
        "'2025-03-01' AS txn_date",
        "'10:00' AS txn_time",
    )
    return cleaning.union_ledgers(df.where("line_id >= 3"), df.where("line_id < 3"))


@pytest.mark.parametrize("most_words", [0, relational.BITMAP_WORDS])
def test_filters_to_open_accounts_with_or_without_bitmap(stacked, most_words):
    with (
        mock.patch.object(relational, "BITMAP_WORDS", most_words),
        mock.patch.object(analysis, "screened", lambda df, *_: df),
    ):
        filtered_df = analysis.classify_jointly(stacked, only_open=True).rows
    assert values(filtered_df, "line_id") == [
        line for line in range(200) if line % 10 < 3
    ]


def test_open_account_filter_adds_no_window(stacked):
    filtered, unfiltered = (
        analysis.classify_jointly(stacked, only_open=flag) for flag in (True, False)
    )
    assert get_executed_plan(filtered.rows).count("Window ") == get_executed_plan(
        unfiltered.rows
    ).count("Window ")


def test_fit_aggregates_sorted_ledgers_without_extra_sort(spark, stacked):
    original_distil, plans = kmeans.distil, []

    def capture_plan(spark_session, label, build, **options):
        plans.append(get_executed_plan(build()))
        return original_distil(spark_session, label, build, **options)

    with mock.patch.object(kmeans, "distil", capture_plan):
        _, clustered = AUTO_K.cluster(
            analysis.classify_jointly(stacked, only_open=True)
        )
    (plan,) = plans
    post_shuffle_plan = plan.partition("Exchange ")[0]
    assert re.findall(r"- (\w+Aggregate|Sort)\b", post_shuffle_plan) == [
        "SortAggregate",
        "Sort",
    ]
    assert clustered.rows.where("cluster IS NOT NULL").count() == 60
    assert spark.conf.get(session.SORTED_GROUPS_SETTING, None) is None


def test_micro_spend_matches_builtin_and_custom_labels(spark):
    labels = [
        "micro_recurring",
        "My MICRO",
        "primary",
        "Primary",
        "extraordinary",
        None,
    ]
    df = create_df(
        spark, "amount DOUBLE, category STRING", zip((1, 2, 4, 8, 16, 32), labels)
    )
    assert tuple(df.agg(*spend_aggregates()).first()) == (63, 3, 4, 16)
