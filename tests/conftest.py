"""Shared fixture: one local Spark session for the whole test run."""

from __future__ import annotations

import pytest

from mydex.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=8)
