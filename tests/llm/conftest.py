"""Fixtures for the training-data operators."""

import pytest


@pytest.fixture(scope="session")
def corpus_dir(recorded) -> str:
    return str(recorded / "sf0.01")


@pytest.fixture(autouse=True)
def several_small_partitions(settings):
    """Stop AQE from coalescing small shuffles into one partition, which would hide bugs at partition boundaries."""
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def no_broadcasts(settings, monkeypatch):
    """Disable broadcast joins to exercise the code paths for lookup tables that are too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tillstream.operators.joins.BROADCAST_ROWS", 0)
