"""Tests for column expressions on typical and edge-case values."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, get

from pennytrail.functions import clock, money, text, vectors
from tests.support import create_df, records, settings, values


def evaluate(spark, column_fn, inputs, data_type="STRING"):
    df = create_df(spark, f"line_id INT, value {data_type}", enumerate(inputs))
    return values(df.withColumn("result", column_fn(col("value"))), "result")


def assert_maps(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases), strict=True)) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_accepts_plain_decimals_only(spark, ansi):
    valid = {
        "3": 3.0,
        "+4.50": 4.5,
        ".75": 0.75,
        "5.": 5.0,
        "1e3": 1000.0,
        "\xa0-2\n": -2.0,
    }
    invalid = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "12,5",
        "5d",
        "0x1F",
        "1e15",
        "1e999",
        "1 2",
        "٣",
        "1_0",
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, text.number, valid | dict.fromkeys(invalid))


def test_number_passes_finite_doubles_through_unchanged(spark):
    doubles = [0.1 + 0.2, 1e-7, 123456789012.25, float("nan"), float("inf")]
    assert evaluate(spark, text.number, doubles, "DOUBLE") == [*doubles[:3], None, None]


def test_whole_number_truncates_toward_zero(spark):
    assert_maps(spark, text.whole_number, {"7.0": 7, "2.7": 2, "-2.7": -2, "x7": None})


def test_clean_name_trims_only_surrounding_whitespace(spark):
    cases = {
        None: "",
        " \t": "",
        "\u3000Café  au lait\r\n": "Café  au lait",
        "\u200btea": "\u200btea",
    }
    assert_maps(spark, text.clean_name, cases)


def test_valid_date_requires_calendar_date_without_whitespace(spark):
    valid = {"2024-2-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    invalid = [
        None,
        "2025-02-29",
        "0000-01-01",
        "2025-02",
        "2025-02-16 ",
        "2025-02-16\n",
        "20240218",
    ]
    assert_maps(spark, clock.valid_date, valid | dict.fromkeys(invalid))


def test_decimal_hour_parses_times_and_numbers(spark):
    valid = {"14:30": 14.5, "7:5": 7.08, " 09:50 ": 9.83, "99": 99.0, "9.125": 9.125}
    invalid = [None, "", "99:99", "24:00", "14:30:00", "007:05", "-1:30", "noonish"]
    assert_maps(spark, clock.decimal_hour, valid | dict.fromkeys(invalid))


def test_decimal_hour_rounds_every_minute_to_two_places(spark):
    cases = {f"{h}:{m}": round(h + m / 60, 2) for h in range(24) for m in range(60)}
    assert_maps(spark, clock.decimal_hour, cases)


def test_normalize_date_and_time_default_to_now_in_any_time_zone(spark):
    # 02:30 does not exist in Berlin on that day because of the DST transition.
    now = expr("TIMESTAMP_NTZ '2025-03-30 02:30:59.9'")
    dates = {
        None: "2025-03-30",
        "2024-3-7": "2024-03-07",
        "0987-1-2": "0987-01-02",
        "": None,
    }
    times = {None: "02:30", "7:5": "07:05", " 7:05": None, "16.5": None, "": None}
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert_maps(spark, lambda value: clock.normalize_date(value, now), dates)
        assert_maps(spark, lambda value: clock.normalize_time(value, now), times)


def test_time_of_day_drops_seconds(spark):
    timestamps = [datetime(2025, 3, 1, 7, 5, 59)]
    assert evaluate(spark, clock.time_of_day, timestamps, "TIMESTAMP_NTZ") == ["07:05"]


def test_usable_budget_keeps_non_positive_values_unless_positive_is_required(spark):
    assert_maps(
        spark,
        money.usable_budget,
        {None: 500, "abc": 500, "inf": 500, "-5": -5, "0": 0},
    )
    positive_only_cases = {"-5": 80, "0": 80, "7": 7}
    assert_maps(
        spark,
        lambda value: money.usable_budget(value, 80, positive=True),
        positive_only_cases,
    )


def test_round_cents_rounds_half_to_even(spark):
    assert evaluate(spark, money.round_cents, [0.125, 0.375, 1.015], "DOUBLE") == [
        0.12,
        0.38,
        1.01,
    ]


def test_distances_and_zscores_match_numpy_for_short_and_long_arrays(spark):
    rng = np.random.default_rng(1)
    shapes = [(1, 1), (2, 3), (5, 5), (6, 5), (5, 7), (9, 8)]
    cases = [
        (rng.normal(size=d).tolist(), rng.normal(size=(k, d)).tolist())
        for k, d in shapes
    ]
    cases.append(([0.0], [[2.0], [-2.0], [2.0]]))
    result_df = (
        create_df(spark, "vector ARRAY<DOUBLE>, centroids ARRAY<ARRAY<DOUBLE>>", cases)
        .withColumn("distances", vectors.centroid_distances("vector", "centroids"))
        .withColumn("cluster", vectors.nearest(col("distances")))
        .withColumn("first", get("distances", 0))
        .withColumn("zscore", vectors.population_zscore("first", "distances"))
    )
    for row in records(result_df):
        expected = np.linalg.norm(np.array(row["centroids"]) - row["vector"], axis=1)
        assert row["distances"] == pytest.approx(expected)
        assert row["cluster"] == expected.argmin()
        assert row["zscore"] == pytest.approx(
            (expected[0] - expected.mean()) / (expected.std() or 1)
        )
