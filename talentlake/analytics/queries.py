"""Report entry points. Each takes `(spark, data_dir)` and runs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from talentlake.analytics import (
    activity,
    companies,
    hiring,
    languages,
    listings,
    places,
    repositories,
    salaries,
)
from talentlake.analytics.search import compare_with_board, keyword_search
from talentlake.inputs import read_cleaned, read_input, read_star_schema
from talentlake.plans.lake import Lake
from talentlake.plans.queries import latest_adverts
from talentlake.plans.silver import clean_jobs
from talentlake.sources.parquet import replace_table


def _stored(df: DataFrame, name: str) -> DataFrame:
    return replace_table(df, f"{Lake.fresh(df.sparkSession).gold}/{name}")


def advert_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each advert stayed listed, and whether it was relisted."""
    return listings.compute_lifetimes(read_input(spark, data_dir, "job_adverts"))


def advert_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per country, the share of adverts that are still open after each number of collections."""
    return listings.estimate_survival(read_input(spark, data_dir, "job_adverts"))


def collection_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag collections in which a search returned far fewer or far more adverts than its recent baseline."""
    return listings.detect_collection_anomalies(
        read_input(spark, data_dir, "job_adverts")
    )


def advert_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returned and removed adverts per collection and country."""
    return listings.compute_listing_churn(read_input(spark, data_dir, "job_adverts"))


def advert_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keyword searches against the collected adverts and identify matches the job board never returned."""
    matches = keyword_search(latest_adverts(spark, data_dir))
    return compare_with_board(matches, read_input(spark, data_dir, "job_adverts"))


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the adverts returned by different search phrases."""
    return listings.phrase_overlap(read_input(spark, data_dir, "job_adverts"))


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adverts and employers by country, region and town."""
    return places.rollup_by_location(read_input(spark, data_dir, "job_adverts"))


def location_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mapping from each location name variant to its canonical name, region and town."""
    return _stored(
        places.resolve_locations(read_input(spark, data_dir, "job_adverts")),
        "location_names",
    )


def reposted_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies that were reposted under a new advert id."""
    return listings.find_reposts(latest_adverts(spark, data_dir))


def normalized_salary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's salary distribution in US dollars, counting every advert once."""
    return salaries.usd_by_category(
        latest_adverts(spark, data_dir), read_input(spark, data_dir, "job_markets")
    )


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag adverts whose salary is an outlier."""
    return salaries.find_salary_outliers(latest_adverts(spark, data_dir))


def advert_yearly_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each advert's stated pay to an annual amount, regardless of its format."""
    return salaries.yearly_pay(
        read_input(spark, data_dir, "job_adverts"),
        read_input(spark, data_dir, "job_markets"),
    )


def advert_pay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pay increases and decreases made to adverts while they were listed."""
    return salaries.pay_changes(read_input(spark, data_dir, "job_adverts"))


def advertised_vs_reported_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare advertised salaries with survey-reported salaries per country."""
    survey = read_cleaned(spark, data_dir, "survey")
    markets = read_input(spark, data_dir, "job_markets")
    return salaries.compare_advertised_and_reported(
        latest_adverts(spark, data_dir), survey, markets
    )


def developer_salary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported pay by language within each country."""
    return salaries.reported_by_language(read_cleaned(spark, data_dir, "survey"))


def developer_salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute salary benchmarks by country, role and experience."""
    return salaries.reported_by_experience(read_cleaned(spark, data_dir, "survey"))


def remote_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pay of remote, hybrid and on-site developers with that of their peers."""
    return salaries.remote_gap(read_cleaned(spark, data_dir, "survey"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of advertised pay per collection and country, for monitoring."""
    jobs = clean_jobs(
        read_input(spark, data_dir, "job_adverts"),
        keep=["collection_date", "search_country"],
    )
    return salaries.monitored_quantiles(jobs)


def jobs_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs for every combination of category, contract type and working time."""
    return hiring.cube(*read_star_schema(spark, data_dir))


def top_employers_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three employers by job count in each location."""
    return hiring.top_employers(*read_star_schema(spark, data_dir))


def monthly_hiring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly job counts per category."""
    return hiring.monthly_trend(*read_star_schema(spark, data_dir))


def company_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mapping from each company name variant to its canonical name."""
    return _stored(
        companies.resolve_company_names(read_input(spark, data_dir, "job_adverts")),
        "company_names",
    )


def employer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employer's current adverts, locations, reposts and pay across all its name variants."""
    name_mapping = companies.resolve_company_names(
        read_input(spark, data_dir, "job_adverts")
    )
    return companies.build_employer_profiles(
        latest_adverts(spark, data_dir),
        name_mapping,
        read_input(spark, data_dir, "job_markets"),
    )


def language_use_and_wish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who use, want, would keep using and would adopt each language."""
    return languages.count_used_and_wanted(read_cleaned(spark, data_dir, "survey"))


def language_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count developers' intended migrations from one language to another."""
    return languages.count_language_migrations(read_cleaned(spark, data_dir, "survey"))


def language_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of languages that are frequently used together."""
    return languages.find_frequent_stacks(read_cleaned(spark, data_dir, "survey"))


def language_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare employer demand for each language with its repository and developer counts."""
    adverts = read_input(spark, data_dir, "job_adverts")
    language_aliases = read_input(spark, data_dir, "language_names")
    repos = read_cleaned(spark, data_dir, "repositories")
    survey = read_cleaned(spark, data_dir, "survey")
    return languages.supply_and_demand(adverts, repos, survey, language_aliases)


def language_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the share of adverts that mention each language across collections."""
    adverts = read_input(spark, data_dir, "job_adverts")
    language_aliases = read_input(spark, data_dir, "language_names")
    return languages.demand_trend(adverts, language_aliases)


def top_repositories_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most-starred repositories for each tracked language."""
    return repositories.most_starred(read_cleaned(spark, data_dir, "repositories"))


def repository_star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how fast each repository gains stars."""
    return repositories.star_growth(read_input(spark, data_dir, "repo_snapshots"))


def repository_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a version history of each repository's name and language changes."""
    return _stored(
        repositories.build_version_history(
            read_input(spark, data_dir, "repo_snapshots")
        ),
        "repository_history",
    )


def daily_activity_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events by each repository's language as of the event date."""
    events = read_input(spark, data_dir, "event_log")
    captures = read_input(spark, data_dir, "repo_snapshots")
    return activity.daily_by_language(events, captures)


def actor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new actors."""
    return activity.weekly_cohort_retention(read_input(spark, data_dir, "event_log"))


def trending_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten repositories by increase in new watchers."""
    return activity.rank_trending_repositories(read_input(spark, data_dir, "event_log"))


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each repository depends on its top contributors."""
    return activity.concentration(read_input(spark, data_dir, "event_log"))


def approx_active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches and use them to estimate daily, 7-day and 28-day active actors."""
    sketches = activity.daily_actor_sketches(read_input(spark, data_dir, "event_log"))
    return activity.estimate_active_actors(_stored(sketches, "daily_actor_sketches"))
