"""Tests for reports and audits against hand-calculated results for a 12-row dataset.

With so few rows, nearly all thresholds are at their lower bounds: amounts 8, 12 and 25, frequencies
3 and 4, impacts 20 and 60. The low-frequency threshold is 1 for account 1, 2 for account 2, and 1.4
for both accounts pooled.
"""

from math import sqrt

import pytest

from pennytrail.cli import JOBS
from pennytrail.schema import EXTRAORDINARY, PRIMARY
from pennytrail.schema import MICRO_OCCASIONAL as OCCASIONAL
from pennytrail.schema import MICRO_RECURRING as RECURRING
from tests.examples import make_expense, numbered, make_saved_model, submission
from tests.support import append_input_files

TABLES = {
    "accounts": [(1, "100"), (2, None)],
    "history_expenses": numbered(
        [
            make_expense("tea", 2, "2025-01-05", frequency=2, expense_id="1"),
            make_expense(" tea ", 4, "2025-01-20", frequency=9, expense_id="1.0"),
            make_expense("bus", 6, "2025-02-01", "junk"),
            make_expense("taxi", 40, "2025-02-02", "22:00", frequency=1),
            make_expense(" ", "x", None),
            *[make_expense("lunch", 30, "2025-01-07", account_id=2)] * 2,
            *[make_expense("tea", 2, "2025-01-07", account_id=2)] * 2,
        ]
    ),
    "current_expenses": numbered(
        [
            make_expense("tea", 2.125, "2025-01-25"),
            make_expense("tea", 2, "2025-01-26"),
            make_expense("gym", "x", None, account_id=3),
        ]
    ),
    # Cluster 2 duplicates cluster 0, so it stays empty. Account 2's JSON is deliberately truncated.
    "saved_models": [
        make_saved_model(
            1,
            ["frequency", "amount"],
            [[2, 3], [1, 36], [2, 3], [1, 6]],
            ["snack", "rare"],
        ),
        (2, '{"centroids": [['),
        make_saved_model(4, ["amount"], [[5]]),
    ],
    "expense_submissions": [
        submission(1, name=" ", amount=0, date="x", time="x"),
        submission(2, amount=0, date="x", time="x"),
        submission(3, date="2025-02-30", time="x"),
        submission(4, time="8"),
        *[submission(5, day=9, name=" Tea", date=None, time="8:5")] * 2,
    ],
}

EXPECTED = {
    "validate_transactions": [
        (1, 1, "blank_name", None, None, None, None),
        (2, 1, "bad_amount", None, None, None, None),
        (3, 1, "bad_date", None, None, None, None),
        (4, 1, "bad_time", None, None, None, None),
        (5, 1, None, "Tea", 2, "2025-03-09", "08:05"),
    ],
    "ledger_quality_report": [
        (0, 1, 5, 1, 1, 1, 1, 2, 2, 1),
        (0, 2, 4, 0, 0, 0, 0, 0, 4, 0),
        (1, 1, 2, 0, 0, 0, 0, 0, 2, 0),
        (1, 3, 1, 0, 1, 1, 0, 1, 0, 0),
    ],
    "category_counts": [
        (1, EXTRAORDINARY, 1, 2),
        (1, OCCASIONAL, 4, 1),
        (2, EXTRAORDINARY, 2, 1),
        (2, OCCASIONAL, 2, 2),
    ],
    "monthly_spend_summary": [
        (1, "2025-01", 2, 6, 6, 0, 0, 6),
        (1, "2025-02", 2, 46, 6, 0, 40, 6),
        (1, "undated", 1, 0, 0, 0, 0, 0),
        (2, "2025-01", 4, 64, 4, 0, 60, 0.8),
    ],
    "top_micro_expenses": [
        (1, 1, "bus", 1, 1, 6),
        (1, 2, "tea", 2, 1, 6),
        (2, 1, "tea", 2, 1, 4),
    ],
    "classify_pooled": [
        (1, 1, 7, OCCASIONAL),
        (2, 1, 7, OCCASIONAL),
        (3, 1, 4, OCCASIONAL),
        (4, 1, 1, EXTRAORDINARY),
        (5, 1, 4, OCCASIONAL),
        (6, 2, 6, PRIMARY),
        (7, 2, 6, PRIMARY),
        (8, 2, 7, OCCASIONAL),
        (9, 2, 7, OCCASIONAL),
    ],
    "single_ledger_summary": [
        (EXTRAORDINARY, 1, 40, 8),
        (OCCASIONAL, 2, 6, 1.2),
        (RECURRING, 4, 10, 2),
        (PRIMARY, 2, 60, 12),
    ],
    "classified_report": [
        (1, 1, "tea", RECURRING, 2.12, "2025-01-25", "10:00", 4, 8.5, 8.5),
        (2, 1, "tea", RECURRING, 2, "2025-01-26", "10:00", 4, 8, 8),
        (3, 3, "gym", OCCASIONAL, 0, "", "10:00", 0, 0, 0),
    ],
    "single_ledger_report": [
        (1, "tea", RECURRING, 2.12, "2025-01-25", "10:00", 6, 12.75, 2.55),
        (2, "tea", RECURRING, 2, "2025-01-26", "10:00", 6, 12, 2.4),
        (3, "gym", OCCASIONAL, 0, "", "10:00", 0, 0, 0),
    ],
    "history_effect": [
        (1, OCCASIONAL, RECURRING, 2, 4.125),
        (3, OCCASIONAL, OCCASIONAL, 1, 0),
    ],
    "centroid_table": [
        (1, 0, 3, None, 2, None, None, "snack"),
        (1, 1, 36, None, 1, None, None, "rare"),
        (1, 2, 3, None, 2, None, None, "undefined"),
        (1, 3, 6, None, 1, None, None, "undefined"),
        (4, 0, 5, None, None, None, None, "undefined"),
    ],
    "centroid_drift": [
        (1, 0, 2, 1, 0),
        (1, 1, 1, 4, 4),
        (1, 2, 0, None, None),
        (1, 3, 1, 0, 0),
        (4, 0, 0, None, None),
    ],
    "cluster_names": [
        (1, 0, "micro", OCCASIONAL),
        (1, 1, PRIMARY, EXTRAORDINARY),
        (1, 2, "profile 2", "profile 2"),
        (1, 3, OCCASIONAL, OCCASIONAL),
        (4, 0, "profile 0", "profile 0"),
    ],
    "cluster_category_counts": [
        (1, -1, OCCASIONAL, 1, 1),
        (1, 0, OCCASIONAL, 2, 1),
        (1, 1, EXTRAORDINARY, 1, 1),
        (1, 3, OCCASIONAL, 1, 1),
        (2, -1, EXTRAORDINARY, 2, 1),
        (2, -1, OCCASIONAL, 2, 2),
    ],
    "feature_trace": [
        (1, 0, 1, 0, "frequency", 2, 2),
        (1, 1, 1, 0, "amount", 2, 3),
        (2, 0, 1, 0, "frequency", 2, 2),
        (2, 1, 1, 0, "amount", 4, 3),
        (3, 0, 1, 3, "frequency", 1, 1),
        (3, 1, 1, 3, "amount", 6, 6),
        (4, 0, 1, 1, "frequency", 1, 1),
        (4, 1, 1, 1, "amount", 40, 36),
    ],
    "model_rule_agreement": [
        (EXTRAORDINARY, "rare", 1, 1, 40, 1),
        (OCCASIONAL, "snack", 2, 1, 6, 2 / 3),
        (OCCASIONAL, "undefined", 1, 1, 6, 1 / 3),
    ],
    "first_per_name": [
        (1, "", 0, 5, 0, 10, 0, 0, 0, 0, RECURRING, sqrt(13), -0.636, [2, 3]),
        (1, "bus", 0, 3, 6, None, 1, 6, 6, 3, OCCASIONAL, 0, -0.7476, [1, 6]),
        (1, "taxi", 0, 4, 40, 22, 1, 40, 40, 1, EXTRAORDINARY, 4, -1.7253, [1, 36]),
        (1, "tea", 0, 1, 2, 10, 4, 8, 8, 0, RECURRING, sqrt(5), -0.6438, [2, 3]),
        (2, "lunch", 0, 6, 30, 10, 2, 60, 12, *[None] * 5),
        (2, "tea", 0, 8, 2, 10, 2, 4, 0.8, *[None] * 5),
        (3, "gym", 1, 3, 0, 10, 0, 0, 0, *[None] * 5),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return append_input_files(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_calculated_result(spark, data_dir, name):
    actual = sorted(map(tuple, JOBS[name](spark, data_dir).collect()))
    assert actual == [
        tuple(pytest.approx(v, abs=1e-4) for v in row) for row in EXPECTED[name]
    ]
