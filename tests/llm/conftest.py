"""Shared fixtures for the corpus operator tests."""

import pytest


@pytest.fixture
def in_tiny_batches(settings):
    """Limit Arrow batches to two rows so that even small groups and partitions span multiple batches."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
