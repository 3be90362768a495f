"""Fixtures for the corpus tests."""

import pytest

from cohortkit.operators import joins


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the code paths for large tables."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
