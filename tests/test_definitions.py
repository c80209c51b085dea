"""Test that every query with a SQL definition returns the same result as that definition."""

from functools import partial

import pytest

from talentlake.catalog import QUERIES
from talentlake.definitions import defined_names, definition
from tests.support import assert_matches_sql, submit_checks, get_selected_parameters


@pytest.fixture(scope="module")
def comparisons(spark, request):
    def check_query(name: str, data_dir: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), definition(name), data_dir)

    cases = [
        (case["name"], case["tables"])
        for case in get_selected_parameters(request, "test_query_matches_its_sql")
    ]
    checks = {
        (name, dataset): partial(check_query, name, request.getfixturevalue(dataset))
        for name, dataset in cases
    }
    return submit_checks(checks)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(defined_names() & QUERIES.keys()))
def test_query_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()
