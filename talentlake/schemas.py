"""Explicit schemas for streaming sources, text-based inputs and warehouse tables."""

ADVERT_DOCUMENT = """
    metadata struct<page_id: bigint, search_country: string, search_query: string, collection_date: string>,
    total_results bigint, results array<variant>
"""

REPOSITORY_RECORD = """
    id bigint, name string, full_name string, owner struct<login: string>, language string,
    stargazers_count bigint, forks_count bigint, open_issues_count bigint,
    created_at string, updated_at string, pushed_at string, html_url string, topics array<string>
"""

REPOSITORY_PAGES = f"""
    page_id bigint, collection_date string, search_language string, page_no int, http_status int,
    body struct<total_count: bigint, items: array<struct<{REPOSITORY_RECORD}>>>
"""

REPOSITORY_DOCUMENT = f"""
    metadata struct<
        source: string, language: string, collection_date: string,
        page_id: bigint, total_items_collected: bigint
    >,
    items array<struct<{REPOSITORY_RECORD}>>
"""

# Required columns for each bronze CSV table. Dots are part of the column name. Extra columns are preserved.
BRONZE = {
    "jobs": """
        title string, `company.display_name` string, `location.display_name` string,
        `category.label` string, salary_min string, salary_max string,
        contract_type string, contract_time string, created string,
        search_country string, search_query string, collection_date string
    """,
    "repositories": """
        id bigint, name string, full_name string, `owner.login` string, language string,
        stargazers_count string, forks_count string, open_issues_count string,
        created_at string, updated_at string, pushed_at string, html_url string,
        search_language string, collection_date string
    """,
    "survey": """
        responseid bigint, country string, employment string, remotework string, devtype string,
        yearscodepro string, convertedcompyearly string,
        languagehaveworkedwith string, languagewanttoworkwith string, industry string
    """,
}

DIMENSIONS = ("company", "location", "source", "category")

FACT_JOBS = """
    job_id bigint, job_title string,
    company_id bigint, location_id bigint, source_id bigint, category_id bigint,
    salary_min double, salary_max double, contract_type string, contract_time string, created_at timestamp
"""

# Facts imported with string timestamps keep the original string, which may not be parseable.
STORED_FACTS = f"{FACT_JOBS}, created_text string"

GOLD = {
    "jobs_by_location": "location string, job_count bigint, count_rank bigint",
    "salary_by_category": """
        category string, job_count bigint,
        avg_salary_min double, avg_salary_max double, min_salary double, max_salary double, count_rank bigint
    """,
    "language_popularity": "language string, repo_count bigint, avg_stars double, max_stars int, count_rank bigint",
    "developer_salary_by_country": """
        country string, developer_count bigint, avg_salary_yearly double, count_rank bigint
    """,
}

POLLED_EVENTS = """
    id string, type string, repo struct<name: string>, actor struct<login: string>,
    created_at string, polled_at timestamp
"""

MESSAGES = "topic_partition int, message_offset bigint, sent_at timestamp, value binary"
DEAD_LETTERS = "message_offset bigint, sent_at timestamp, reason string, byte_count int, value binary"

EVENT_FIELDS = (
    "event_id",
    "event_type",
    "repo_name",
    "actor_login",
    "created_at",
    "source",
)
EVENTS = ", ".join(f"{field} string" for field in EVENT_FIELDS)
