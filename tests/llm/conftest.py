"""Fixtures for the corpus tests."""

import os

import pytest

from tests.llm.corpus import NO_BROADCAST_SETTINGS
from tests.support import settings


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every join shuffles, as it would on a large corpus."""
    with settings(spark, NO_BROADCAST_SETTINGS):
        yield
