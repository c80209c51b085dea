"""Tests for loading and querying the star schema."""

import json
from pathlib import Path

import pytest

from talentlake.definitions import definition
from talentlake.inputs import read_cleaned
from talentlake.plans import queries
from talentlake.schemas import DIMENSIONS
from tests.support import assert_rows, collect_rows, run_sql


@pytest.fixture
def jobs(spark, awkward_dir):
    return read_cleaned(spark, awkward_dir, "jobs")


def assert_facts_match_silver(facts_df, data_dir):
    columns, rows = run_sql(definition("silver_jobs"), data_dir)
    assert_rows(facts_df.select(*columns), rows)


def get_ids_by_name(facts: list, dimension: str) -> dict:
    pairs = {(fact[dimension], fact[f"{dimension}_id"]) for fact in facts} - {
        (None, None)
    }
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("ranked_event_counts", "ranking, event_count DESC, group_name"),
    ],
)
def test_query_results_are_sorted(spark, awkward_dir, name, order):
    _, expected = run_sql(
        f"SELECT * FROM ({definition(name)}) ORDER BY {order}", awkward_dir
    )
    assert collect_rows(getattr(queries, name)(spark, awkward_dir)) == expected
