"""Query plan checks for scalability: scan pruning, predicate pushdown, and no single-partition stages."""

import re

import pytest
from pyspark.sql import functions as F

from talentlake.catalog import QUERIES
from talentlake.inputs import read_input
from talentlake.plans import advert_pages, silver
from talentlake.sources.parquet import create_small_df
from talentlake.streaming.patterns import session_table
from tests.awkward import START
from tests.support import get_final_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster", "whole_scan_details")

# Operators that cross join rows, collect them in a single task, or serialize them to Python workers.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "SinglePartition",
    "collect_list",
    "Python",
    "Pandas",
)


@pytest.fixture
def whole_scan_details(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


def extract_scan_details(plan: str, name: str) -> list[str]:
    return re.findall(rf"{name}: (\[.*?\]|struct<.*>)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "actor_retention",
        "advert_flow",
        "advert_keyword_search",
        "advert_lifetimes",
        "advert_survival",
        "contributor_concentration",
        "daily_activity_by_language",
        "developer_salary_by_language",
        "jobs_cube",
        "language_supply_demand",
        "location_rollup",
        "monthly_hiring_trend",
        "normalized_salary_by_category",
        "ranked_event_counts",
        "related_repositories",
        "reposted_adverts",
        "top_repositories_per_language",
        "trending_repositories",
    ],
)
def test_report_plans_have_no_unscalable_operators(spark, small_dir, name, written):
    plans = [get_final_plan(df) for df in (QUERIES[name](spark, small_dir), *written)]
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]


def test_event_rankings_share_a_single_scan(spark, small_dir):
    plan = get_final_plan(QUERIES["ranked_event_counts"](spark, small_dir))
    assert extract_scan_details(plan, "ReadSchema") == [
        "struct<event_type:string,repo_name:string>"
    ]


def test_clean_jobs_hashes_descriptions_before_its_only_shuffle(spark, small_dir):
    plan = get_final_plan(
        silver.clean_jobs(read_input(spark, small_dir, "job_adverts"))
    )
    after_shuffle, before_shuffle = plan.split("Exchange ")
    assert "sha2(cast(description" in before_shuffle
    assert "sha2" not in after_shuffle
    assert "IsNotNull(title)" in extract_scan_details(plan, "PushedFilters")[0]


def test_read_raw_prunes_partitions_by_date_range(spark, awkward_dir, lake):
    advert_pages.land_raw(
        advert_pages.decode(read_input(spark, awkward_dir, "advert_pages")), lake.raw
    )
    plan = get_final_plan(
        advert_pages.read_raw(spark, lake.raw, first_date="20250707").select("page_id")
    )
    (filters,) = extract_scan_details(plan, "PartitionFilters")
    assert ">= 20250707" in filters
    assert "= pages" in filters


def test_session_end_filter_is_pushed_below_version_merge(spark, lake):
    table = session_table(spark, lake.live)
    for version in (1, 2):
        table.upsert(
            create_small_df(spark, [("ann", START, START, version, 0)], table.schema),
            version,
        )
    plan = get_final_plan(table.read().where(F.col("session_end") >= START))
    assert (
        "GreaterThanOrEqual(session_end"
        in extract_scan_details(plan, "PushedFilters")[0]
    )
