"""Every job with an exact result matches its SQL definition under any ledger partition layout."""

import pytest

from pennytrail.cli import JOBS
from pennytrail.sources.tables import SCHEMAS
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    LAYOUTS,
    assert_same_rows,
    append_input_files,
    get_job_sql_definitions,
    run_sql,
    settings,
)

SQL_DEFINITIONS = get_job_sql_definitions(JOBS)

# Together, these jobs cover every operation with a separate code path for oversized ledgers.
LAYOUT_JOBS = (
    "budget_sensitivity",
    "export_ledger_csv",
    "first_per_name",
    "ledger_quality_report",
    "pattern_thresholds",
    "replay_ledger_log",
    "score_transactions",
    "standardize_features",
    "top_micro_expenses",
    "two_way_summary",
)

FITTING_JOBS = ("train_model", "auto_segment", "analyze_with_history", "run_end_to_end")


def build_params_with_exhaustive_marks(default_jobs, all_jobs):
    exhaustive_jobs = (name for name in all_jobs if name not in default_jobs)
    return [
        *default_jobs,
        *(pytest.param(name, marks=pytest.mark.exhaustive) for name in exhaustive_jobs),
    ]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return append_input_files(
        tmp_path_factory.mktemp("odd"), **build_edge_case_tables()
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return append_input_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ())
    )


def assert_matches_sql_definition(spark, data_dir, name):
    expected = run_sql(data_dir, SQL_DEFINITIONS[name])
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql_definition(spark, sample_dir, name)


@pytest.mark.parametrize(
    "name", build_params_with_exhaustive_marks(LAYOUT_JOBS, SQL_DEFINITIONS)
)
def test_matches_sql_on_edge_cases_with_oversized_account(spark, odd_dir, name):
    with settings(spark, LAYOUTS["hot_split"]):
        assert_matches_sql_definition(spark, odd_dir, name)


@pytest.mark.parametrize(
    "name", build_params_with_exhaustive_marks(["first_per_name"], LAYOUT_JOBS)
)
def test_matches_sql_with_too_many_oversized_accounts_to_list_or_broadcast(
    spark, odd_dir, name
):
    with settings(spark, LAYOUTS["many_split"]):
        assert_matches_sql_definition(spark, odd_dir, name)


@pytest.mark.parametrize(
    "name", build_params_with_exhaustive_marks(FITTING_JOBS[:2], FITTING_JOBS)
)
def test_model_fits_are_independent_of_partition_layout(spark, odd_dir, name):
    baseline = JOBS[name](spark, odd_dir).toArrow()
    with settings(spark, LAYOUTS["hot_split"]):
        assert_same_rows(JOBS[name](spark, odd_dir), baseline)


@pytest.mark.parametrize(
    "name",
    build_params_with_exhaustive_marks(
        ["run_end_to_end", "single_ledger_summary", "train_pooled_model"],
        [name for name in JOBS if name != "train_single_ledger_model"],
    ),
)
def test_empty_tables_produce_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_empty_single_ledger_produces_untrained_model(spark, empty_dir):
    (model,) = JOBS["train_single_ledger_model"](spark, empty_dir).collect()
    assert (model["trained"], model["n_rows"], model["centroids"]) == (False, 0, [])


@pytest.mark.parametrize(
    "name",
    build_params_with_exhaustive_marks(
        ["load_ledger"], [n for n in JOBS if n.startswith("stream_")]
    ),
)
def test_missing_tables_read_as_empty(spark, tmp_path, name):
    assert JOBS[name](spark, str(tmp_path)).collect() == []
