"""Test query correctness under data skew: one key holds a third of the rows and each step uses multiple partitions."""

from functools import partial
from itertools import cycle

import pyarrow
import pyarrow.parquet
import pytest

from talentlake.catalog import QUERIES
from talentlake.definitions import definition
from talentlake.inputs import input_path
from tests.awkward import TABLE_BUILDERS
from tests.support import assert_matches_sql, submit_checks

# Synthetic column overrides per table, applied to the first and second of every three rows.
HOT_VALUES = {
    "job_adverts": (
        {"id": 777},
        {
            "title": "Data Engineer",
            "company": {"display_name": "Acme"},
            "location": {"display_name": "Lyon"},
        },
    ),
    "repo_snapshots": ({"id": 777}, {"full_name": "hot/repo"}),
    "survey_responses": (
        {"country": "France", "convertedcompyearly": "50000"},
        {"country": None},
    ),
    "event_log": ({"repo_name": "hot/repo"}, {"actor_login": "ann", "event_id": "777"}),
    "warehouse_jobs": ({"job_id": 1}, {"company_id": 1, "location_id": 1}),
    "warehouse_members": ({"member_id": 1}, {"member_name": "Acme"}),
}

QUERIES_BY_HOT_KEY = {
    "advert": ["latest_adverts", "advert_flow", "reposted_adverts", "salary_outliers"],
    "repository": [
        "repository_history",
        "daily_activity_by_language",
        "contributor_concentration",
    ],
    "actor": ["related_repositories", "actor_retention", "event_archive_merge"],
    "country": ["developer_salary_by_language", "remote_pay_gap"],
}


@pytest.fixture(scope="module")
def skewed_dir(small_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("skewed"))
    for name in TABLE_BUILDERS:
        table = pyarrow.parquet.read_table(input_path(small_dir, name))
        rows = [
            row | overrides
            for row, overrides in zip(
                table.to_pylist(), cycle([*HOT_VALUES.get(name, ()), {}])
            )
        ]
        pyarrow.parquet.write_table(
            pyarrow.Table.from_pylist(rows, table.schema), input_path(output_dir, name)
        )
    return output_dir


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("hot_key", QUERIES_BY_HOT_KEY)
def test_queries_match_reference_sql_on_skewed_tables(spark, skewed_dir, hot_key):
    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, skewed_dir), definition(name), skewed_dir
        )

    futures = submit_checks(
        {name: partial(check_query, name) for name in QUERIES_BY_HOT_KEY[hot_key]}
    )
    assert not {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
