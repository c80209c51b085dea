"""Test reports with no SQL equivalent: approximations against exact values, and name matching against brute force."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from talentlake.analytics import (
    companies,
    languages,
    listings,
    places,
    queries,
    salaries,
    search,
)
from talentlake.definitions import definition
from talentlake.inputs import read_input
from talentlake.schemas import BRONZE
from talentlake.sources.csv import read_csv, write_csv
from talentlake.sources.parquet import create_small_df
from tests.support import assert_matches_sql, assert_rows, run_sql

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir"]
)


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_groups(advert_counts: dict[str, int]) -> list[tuple]:
    base_names = {
        name: re.sub(r" (inc\.|ltd|gmbh|sas|b\.v\.|nv)\Z", "", name.lower())
        for name in advert_counts
    }
    match_keys = {
        name: "".join(c for c in text if c.isalpha() or c in "0123456789")
        for name, text in base_names.items()
    }
    groups = {name: {name} for name in match_keys}
    for (a, left), (b, right) in combinations(match_keys.items(), 2):
        if (left and left == right) or (
            min(len(left), len(right)) >= 8 and is_one_edit_apart(left, right)
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (
            name,
            min(group, key=lambda member: (-advert_counts[member], member)),
            advert_counts[name],
            len(group),
        )
        for name, group in groups.items()
    ]


@parametrize_datasets
def test_company_resolution_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = "SELECT trim(company.display_name, ' ') AS name, count(DISTINCT id) FROM job_adverts GROUP BY ALL"
    counts = {
        name: count
        for name, count in run_sql(statement, data_dir)[1]
        if name is not None
    }
    assert_rows(queries.company_resolution(spark, data_dir), brute_force_groups(counts))


def test_company_resolution_handles_borderline_matches(spark):
    chained_names = ["x" * length for length in range(6, 30)]
    edge_cases = [
        "abcdefgh",
        "abcdefg",
        "bacdefgh",
        "abcdefghi",
        "zabcdefgh",
        "Büro 24 GmbH",
        "BÜRO-24",
        "büro24 ltd nv",
    ]
    names = [
        *chained_names,
        *edge_cases,
        "!!",
        "??",
        "",
        "Ltd",
        "𝒜lphabetic",
        "Alphabetic",
    ]
    adverts_df = create_small_df(
        spark, list(enumerate(names)), "id bigint, `company.display_name` string"
    )
    assert_rows(
        companies.resolve_company_names(adverts_df),
        brute_force_groups(dict.fromkeys(names, 1)),
    )


def test_employer_profile_aggregates_name_variants(spark, awkward_dir):
    # Advert 2 duplicates 1, advert 4 duplicates 3, and adverts 13 to 15 duplicate 12.
    assert_rows(
        queries.employer_profiles(spark, awkward_dir),
        [("Acme", 12, 2, 5, 50000.0), ("", 1, 1, 0, None)],
    )


@parametrize_datasets
def test_active_actor_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    statement = (
        f"SELECT event_date, list(actor_login) FROM ({definition('dated_events')})"
    )
    logins = dict(
        run_sql(f"{statement} WHERE actor_login IS NOT NULL GROUP BY 1", data_dir)[1]
    )
    rows = queries.approx_active_actors(spark, data_dir).collect()
    assert {row.event_date: row.event_count for row in rows} == {
        day: len(names) for day, names in logins.items()
    }
    for day, _, *estimates in rows:
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            exact = len(
                {
                    name
                    for login_day, names in logins.items()
                    if 0 <= (day - login_day).days < window_days
                    for name in names
                }
            )
            assert estimate == pytest.approx(exact, rel=0.03)


@parametrize_datasets
def test_approximate_quantiles_are_observed_salaries_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    statement = f"SELECT collection_date, search_country, salary_min FROM ({definition('typed_adverts')})"
    for day, country, salary in run_sql(
        f"{statement} WHERE isfinite(salary_min) ORDER BY salary_min", data_dir
    )[1]:
        groups[day, country].append(salary)
    rows = queries.approx_salary_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.job_count for row in rows} == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for day, country, size, *estimates in rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank, max_rank = bisect_left(
                groups[day, country], estimate
            ) + 1, bisect_right(groups[day, country], estimate)
            assert any(
                abs(rank - quantile * size) <= 0.01 * size + 1
                for rank in range(min_rank, max_rank + 1)
            )


def test_frequent_stacks_include_stack_at_minimum_support(spark):
    answers = ["a;b"] * 7 + ["c;d"] * 6 + ["e"] * 687
    stacks_df = languages.find_frequent_stacks(
        create_small_df(spark, list(zip(answers)), "languages_used string")
    )
    assert_rows(stacks_df, [("a;b", 2, 7, 0.01, 100.0)])


def test_location_rollup_accepts_bronze_csv(spark, awkward_dir, lake):
    write_csv(read_input(spark, awkward_dir, "job_adverts"), lake.bronze)
    rollup_df = places.rollup_by_location(read_csv(spark, lake.bronze, BRONZE["jobs"]))
    assert_matches_sql(rollup_df, definition("location_rollup"), awkward_dir)


def test_location_variants_resolve_to_canonical_name_and_hierarchy(spark):
    rows = [
        (1, "fr", "Évry", ["France", "Essonne", "Évry"]),
        (2, "fr", "Évry", ["France", "Essonne", "Évry"]),
        (3, "fr", "\tÉVRY\xa0", ["France"]),
        (4, "be", "évry", None),
    ]
    schema = "id int, search_country string, `location.display_name` string, `location.area` array<string>"
    expected = [
        ("fr", "Évry", "Évry", "France", "Essonne", "Évry", 2),
        ("fr", "\tÉVRY\xa0", "Évry", "France", "Essonne", "Évry", 1),
        ("be", "évry", "évry", None, None, None, 1),
    ]
    assert_rows(
        places.resolve_locations(create_small_df(spark, rows, schema)), expected
    )


def test_pay_is_annualized_across_input_formats(spark, awkward_dir):
    cases = {
        ("50000", None): ("yearly", 50000.0, None),
        ("45k", "52,000"): ("yearly", 45000.0, 52000.0),
        ("60000", "48000"): ("yearly", 48000.0, 60000.0),
        ("400", "500"): ("day_rate", 88000.0, 110000.0),
        ("5500000", "0"): ("cents", 55000.0, None),
        ("1", "1"): (None, None, None),
    }
    rows = [
        (advert_id, "fr", "20250106", *bounds)
        for advert_id, bounds in enumerate([*cases, ("to be agreed", "9")])
    ]
    schema = "id int, search_country string, collection_date string, salary_min string, salary_max string"
    pay_df = salaries.yearly_pay(
        create_small_df(spark, rows, schema),
        read_input(spark, awkward_dir, "job_markets"),
    )
    assert_rows(pay_df.select("stated_as", "yearly_min", "yearly_max"), cases.values())


def test_survival_estimate_right_censors_open_adverts(spark):
    days_by_advert = {1: "1234", 2: "2", 3: "23", 4: "234", 5: "34", 6: "4"}
    rows = [
        (advert_id, "fr", day)
        for advert_id, days in days_by_advert.items()
        for day in days
    ]
    survival_df = listings.estimate_survival(
        create_small_df(
            spark, rows, "id int, search_country string, collection_date string"
        )
    )
    assert_rows(survival_df, [("fr", 1, 4, 1, 0.75), ("fr", 2, 2, 1, 0.375)])


def test_search_missing_from_collection_is_flagged_as_drop(spark):
    daily_counts = {
        "steady": [900, 1000, 1100],
        "broken": [40, 40, 0],
        "small": [2, 6, 1],
        "flooded": [40, 90, 65],
    }
    rows = [
        (advert_id, "fr", search_query, str(day))
        for search_query, counts in daily_counts.items()
        for day, count in enumerate(counts)
        for advert_id in range(count)
    ]
    adverts_df = create_small_df(
        spark,
        rows,
        "id int, search_country string, search_query string, collection_date string",
    )
    anomalies_df = listings.detect_collection_anomalies(adverts_df).filter(
        "anomaly IS NOT NULL"
    )
    expected = [("broken", "2", "drop"), ("flooded", "1", "spike")]
    assert_rows(
        anomalies_df.select("search_query", "collection_date", "anomaly"), expected
    )


def test_salary_bounds_are_annualized_independently_before_ordering(spark):
    salary_ranges = [
        ("4500000", "55000"),
        ("400", "90000"),
        ("60k", "4000000"),
        ("50000", "7"),
        *[("50000", None)] * 3,
    ]
    schema = "id bigint, salary_min string, salary_max string, search_country string, collection_date string"
    bronze_df = create_small_df(
        spark,
        [(n, *bounds, "fr", "20250106") for n, bounds in enumerate(salary_ranges)],
        schema,
    )
    pay_df = salaries.yearly_pay(
        bronze_df,
        create_small_df(spark, [("fr", 2.0)], "search_country string, usd_rate double"),
    )
    expected = [
        (0, "cents", 45_000.0, 55_000.0, 90_000.0),
        (1, "day_rate", 88_000.0, 90_000.0, 176_000.0),
        (2, "yearly", 40_000.0, 60_000.0, 80_000.0),
        (3, "yearly", 50_000.0, None, 100_000.0),
    ]
    assert_rows(
        pay_df.filter("advert_id < 4").drop("search_country", "stated_min"), expected
    )


def test_blank_locations_are_not_resolved(spark):
    rows = [
        (1, "fr", " ", ["France", "Rhône", "Lyon"]),
        (2, "fr", "\t", ["France", "Nord", "Lille"]),
    ]
    flat_df = create_small_df(
        spark,
        rows,
        "id bigint, search_country string, display_name string, area array<string>",
    )
    resolved_df = places.resolve_locations(
        flat_df.selectExpr(
            "id", "search_country", "struct(display_name, area) location"
        )
    )
    assert_rows(
        resolved_df.select("location", "country", "town"),
        [("", None, None), ("\t", None, None)],
    )


def test_demand_trend_zero_fills_dates_without_mentions(spark):
    rows = [(1, "20250106", "Go go", None), (2, "20250113", "Cook", None)]
    adverts_df = create_small_df(
        spark,
        rows,
        "id bigint, collection_date string, title string, description string",
    )
    trend_df = languages.demand_trend(
        adverts_df,
        create_small_df(spark, [("go", "go")], "spelling string, language string"),
    )
    assert_rows(
        trend_df, [("20250106", "go", 1, 1, 1.0), ("20250113", "go", 0, 1, 0.0)]
    )


def test_keyword_search_accepts_arbitrary_phrases_and_ranks_by_relevance(spark):
    rows = [
        (1, "c++ dev", "Rust, and more C++"),
        (2, "rust", "c++"),
        (3, "c dev", "rust"),
        (4, None, None),
    ]
    adverts_df = create_small_df(
        spark, rows, "advert_id bigint, job_title string, description string"
    )
    matches_df = search.keyword_search(
        adverts_df.selectExpr("*", "'fr' search_country"),
        ["Rust C++ rust", "?", "cobol"],
    )
    board_results_df = create_small_df(
        spark, [(1, "Rust C++ rust"), (2, "rust")], "id bigint, search_query string"
    )
    actual = search.compare_with_board(matches_df, board_results_df).collect()
    assert [(row.advert_id, row.found_by_board) for row in actual] == [
        (2, False),
        (1, True),
    ]
