"""Tests for cleaning, frequency counts and feature engineering on handwritten rows."""

import pytest

from pennytrail.operators import cleaning, features
from pennytrail.operators.ledgers import Ledgers
from pennytrail.schema import BASIC_FEATURES, FEATURES
from pennytrail.sources.tables import SCHEMAS
from tests.examples import make_expense, numbered
from tests.support import assert_same_rows, create_df, records, values

MIXED_DATES = (
    make_expense(date="2026-05-01", frequency=9),
    make_expense(" tea\t", date="2026-5-31"),
    make_expense(date="2025-05-01"),
    make_expense("Tea", date="2026-05-01"),
    make_expense(date=None, frequency=7.5),
    make_expense(date="junk", frequency="often"),
    make_expense(date=None),
    make_expense(" ", frequency=4),
    make_expense(date="2026-05-01", account_id=2),
)


def ledgers(spark, rows, keys=("account_id",)):
    return Ledgers.of(
        create_df(spark, SCHEMAS["history_expenses"], numbered(rows)), keys
    )


def test_frequency_counts_by_name_and_month_with_fallback(spark, layout):
    prepared = cleaning.add_basic_features(ledgers(spark, MIXED_DATES))
    assert values(prepared.rows, "frequency") == [2, 2, 1, 1, 7.5, 2, 2, 0, 1]


def test_conform_fills_missing_values_before_recounting_and_is_idempotent(
    spark, layout
):
    conformed = cleaning.conform_and_recount(ledgers(spark, MIXED_DATES))
    assert values(conformed.rows, "frequency") == [2, 2, 1, 1, 7, 0, 0, 0, 1]
    assert_same_rows(cleaning.conform_and_recount(conformed).rows, conformed.rows)


def test_table_is_single_ledger_without_grouping_keys(spark):
    prepared = cleaning.add_basic_features(ledgers(spark, MIXED_DATES, keys=()))
    assert values(prepared.rows, "frequency") == [3, 3, 1, 1, 7.5, 2, 2, 0, 3]


def test_invalid_amount_is_null_for_analysis_and_zero_in_storage(spark):
    raw_ledgers = ledgers(spark, [make_expense(amount="abc"), make_expense(amount=5)])
    assert values(cleaning.add_basic_features(raw_ledgers).rows, "amount") == [None, 5]
    assert values(cleaning.conform_and_recount(raw_ledgers).rows, "amount") == [0, 5]


def test_existing_decimal_hour_takes_precedence_and_missing_columns_are_added(spark):
    schema = "line_id INT, txn_time STRING, hour_decimal DOUBLE"
    df = create_df(
        spark, schema, [(1, "junk", 10.5), (2, "08:00", 16.0), (3, "08:30", None)]
    )
    assert values(
        cleaning.add_basic_features(Ledgers.of(df, ())).rows, "hour_decimal"
    ) == [10.5, 16, 8.5]


@pytest.mark.parametrize(
    ("budget", "shares"), [(200, [2.5, 4, 0]), (0, [0, 0, 0]), (-1, [0, 0, 0])]
)
def test_monthly_impact_uses_recounted_frequency(spark, budget, shares):
    raw_rows = [
        make_expense("a", 5, frequency=2),
        make_expense("b", 8, frequency=3),
        make_expense("c", None),
    ]
    features_df = features.build_from_raw(ledgers(spark, raw_rows), budget).rows
    assert values(features_df, "monthly_impact") == [5, 8, None]
    assert values(features_df, "budget_pct") == shares


def test_standardize_skips_incomplete_rows_and_zeroes_constant_features(spark, layout):
    raw_rows = [
        make_expense(amount=1),
        make_expense(amount=3),
        make_expense(amount=100, time=None),
    ]
    standardized_df = features.standardize(
        features.build_from_raw(ledgers(spark, raw_rows))
    ).rows
    assert values(standardized_df, "z_amount") == [-1, 1]
    assert values(standardized_df, "z_hour_decimal") == [0, 0]


def test_features_resolve_to_first_matching_alias(spark):
    df = create_df(
        spark,
        "a STRING, b STRING, c STRING, d INT, e STRING",
        [("9", "2.5", "7:30", 4, "x")],
    )
    result_df = features.coerce_features(
        df.toDF("Monto", "monto", "Hora", "Frecuencia", "note")
    )
    assert records(result_df) == [
        {"note": "x", "amount": 2.5, "hour_decimal": 7.5, "frequency": 4}
    ]


def test_named_features_are_cast_to_numeric_and_only_hour_columns_parse_times(spark):
    df = create_df(
        spark, "hora STRING, ratio STRING, size STRING", [("7:30", "7:30", " 3 ")]
    )
    result_df = features.coerce_features(df, ["hora", "ratio", "size"])
    assert records(result_df) == [{"hora": 7.5, "ratio": None, "size": 3}]


@pytest.mark.parametrize("names", [None, [], ["amount", "size"]])
def test_missing_features_raise_value_error(spark, names):
    with pytest.raises(ValueError, match="frequency|empty|size"):
        features.coerce_features(
            create_df(spark, "amount DOUBLE, hora STRING", []), names
        )


def test_available_features_falls_back_to_basic_unless_all_are_present():
    assert features.available_features(["note", *FEATURES]) == FEATURES
    assert features.available_features(FEATURES[:4]) == BASIC_FEATURES
