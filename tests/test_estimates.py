"""Approximate aggregates stay within their error bounds."""

import math

import numpy as np
import pytest

from pennytrail.operators.patterns import THRESHOLDS
from pennytrail.plans import categories, inputs_sql
from tests.support import to_pandas, query_to_pandas


@pytest.fixture(scope="module")
def history(sample_dir):
    history_pdf = query_to_pandas(sample_dir, inputs_sql.CLASSIFIED_HISTORY)
    return history_pdf.fillna({"amount": 0, "monthly_impact": 0})


def assert_rank_error_within_tolerance(estimates, pdf):
    for estimate, threshold in zip(estimates, THRESHOLDS.values(), strict=True):
        sorted_values = np.sort(pdf[threshold.feature])
        rank = threshold.fraction * (len(pdf) - 1)
        tolerance = 0.001 * len(pdf) + 1
        bounds = sorted_values.take(
            [math.floor(rank - tolerance), math.ceil(rank + tolerance)], mode="clip"
        )
        low, high = bounds.clip(threshold.floor, threshold.ceiling)
        assert low <= estimate <= high


def test_pooled_thresholds_per_month_and_overall(spark, sample_dir, history):
    result_pdf = to_pandas(
        categories.approx_pooled_thresholds(spark, sample_dir)
    ).set_index("period")
    history_by_period = {"all": history} | {
        f"{month:%Y-%m}": pdf for month, pdf in history.groupby("txn_month")
    }
    assert dict(result_pdf["n_rows"]) == {
        period: len(pdf) for period, pdf in history_by_period.items()
    }
    for period, pdf in history_by_period.items():
        assert_rank_error_within_tolerance(
            result_pdf.loc[period, list(THRESHOLDS)], pdf
        )


def test_only_large_ledgers_use_approximate_thresholds(spark, sample_dir, history):
    result_pdf = to_pandas(categories.approx_classify_patterns(spark, sample_dir))
    joined_pdf = history.merge(
        result_pdf, on=["line_id", "account_id"], how="outer", suffixes=("_exact", "")
    )
    assert joined_pdf["large_ledger"].any()
    for _, account_pdf in joined_pdf.groupby("account_id"):
        (thresholds,) = set(map(tuple, account_pdf["thresholds"]))
        assert set(account_pdf["large_ledger"]) == {len(account_pdf) > 2000}
        assert_rank_error_within_tolerance(thresholds, account_pdf)
        match_rate = (account_pdf["rule_no"] == account_pdf["rule_no_exact"]).mean()
        assert match_rate >= (0.99 if len(account_pdf) > 2000 else 1)


def test_approx_distinct_accounts_and_median_per_micro_expense(
    spark, sample_dir, history
):
    result_pdf = to_pandas(categories.approx_micro_name_reach(spark, sample_dir))
    result_pdf = result_pdf.set_index("expense_name")
    micro_pdf = history[
        history["category"].str.startswith("micro") & (history["expense_name"] != "")
    ]
    assert set(result_pdf.index) == set(micro_pdf["expense_name"])
    for name, group_pdf in micro_pdf.groupby("expense_name"):
        n_rows, spend, n_accounts, median = result_pdf.loc[name]
        assert (n_rows, spend) == pytest.approx(
            (len(group_pdf), group_pdf["amount"].sum())
        )
        assert (
            abs(n_accounts - group_pdf["account_id"].nunique()) <= 0.05 * n_accounts + 1
        )
        n_below = (group_pdf["amount"] < median).sum()
        n_above = (group_pdf["amount"] > median).sum()
        assert max(n_below, n_above) <= 0.51 * n_rows
