"""Shared fixtures for the Spark session, sample data and ledger layout settings."""

from __future__ import annotations

import os

import pytest

from pennytrail.session import build_session
from pennytrail.sources.scratch import CHECKPOINT_SETTING
from pennytrail.sources.tables import DEFAULT_BUDGETS_SETTING
from tests.support import LAYOUTS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
            # Use default budgets because most handwritten inputs have no accounts table.
            DEFAULT_BUDGETS_SETTING: "true",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(params=["regular", "oversized"])
def layout(request, spark):
    """Run a test twice: with the regular layout, and with nearly all ledgers split as oversized."""
    with settings(spark, LAYOUTS[request.param]):
        yield request.param
