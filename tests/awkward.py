"""Edge-case input tables. All data, including the malformed text, is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet

NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_TEXT = 'Says "hi", \\ then\nbreaks;\r\n Python, JavaScript and c++ 🙂'
START = datetime(2025, 4, 5, 12, 0, tzinfo=UTC)


def at(seconds: float) -> str:
    """Return the ISO 8601 timestamp `seconds` after `START`."""
    return (START + timedelta(seconds=seconds)).isoformat().replace("+00:00", "Z")


def make_advert(
    advert_id, date="20250106", company="Acme", place="Lyon", category="IT", **overrides
) -> dict:
    area = overrides.pop("area", ["France", "Rhône", "Lyon"])
    return {
        "id": advert_id,
        "title": "Data Engineer",
        "description": "Some Go.",
        "company": {"display_name": company},
        "location": {"display_name": place, "area": area},
        "category": {"label": category},
        "salary_min": "40000",
        "salary_max": "50000",
        "contract_type": "permanent",
        "contract_time": None,
        "created": at(0),
        "search_country": "fr",
        "search_query": "data engineer",
        "collection_date": date,
        **overrides,
    }


def make_repository(repository_id, **overrides) -> dict:
    return {
        "id": repository_id,
        "name": "tool",
        "full_name": f"ann/tool{repository_id}",
        "owner": {"login": "ann"},
        "language": "Python",
        "created_at": at(0),
        "html_url": " https://code.example/tool ",
        "topics": ["a", 'b,"c"'],
        **overrides,
    }


def make_event(
    event_id,
    event_type="PushEvent",
    repo="ann/tool1",
    actor="ann",
    seconds=0,
    **overrides,
) -> dict:
    fields = {
        "event_id": event_id,
        "event_type": event_type,
        "repo_name": repo,
        "actor_login": actor,
    }
    return {**fields, "created_at": at(seconds), **overrides}


def _job_adverts() -> list[dict]:
    sixty_days = 60 * 86_400
    return [
        *[make_advert(1, description=EDGE_CASE_TEXT)] * 3,
        make_advert(1, description=EDGE_CASE_TEXT + "!"),
        make_advert(1, search_query="data analyst", salary_min=" 4.1e4 "),
        make_advert(1, "20250120", salary_min=None),
        make_advert(
            2, "20250113", company=" ACME ", created=at(sixty_days), salary_min="10000"
        ),
        make_advert(
            3,
            "20250113",
            created=at(2 * sixty_days + 1),
            salary_min="160000",
            salary_max="NA",
        ),
        make_advert(
            4,
            "20250120",
            created=at(2 * sixty_days + 1),
            salary_min="400",
            search_query="data analyst",
        ),
        make_advert(
            4, "20250120", created=at(2 * sixty_days + 1), salary_min="4000000"
        ),
        make_advert(
            5,
            company="  ",
            place="",
            category=None,
            salary_min="0",
            area=["France", " ", "Lyon"],
        ),
        make_advert(
            6,
            company="Acme\t",
            place=None,
            category="it",
            salary_min="NaN",
            created="unknown",
            area=None,
        ),
        make_advert(7, title=None, search_country="gb"),
        make_advert(8, company=None, search_country="gb", area=[None, "Kent"]),
        make_advert(
            9,
            title=" ",
            salary_min="45k",
            created="2025-03-30T02:30:00",
            search_country="zz",
        ),
        make_advert(
            10,
            category="Sales",
            salary_min="Infinity",
            created="2025-01-01T00:30:00+02:00",
        ),
        make_advert(
            11, title="", description="", salary_min="60000", search_country="gb"
        ),
        *[
            make_advert(advert_id, "20250120", title="Ingénieur Données ", place="Évry")
            for advert_id in (12, 13, 14, 15)
        ],
        make_advert(None, search_country="be"),
        make_advert(None, "20250113", search_country="be")
        | {"location": None, "category": None},
        make_advert(None, "20250113", search_country="be", category=None)
        | {"location": None},
    ]


def _advert_pages() -> list[dict]:
    def make_record(advert_id, **overrides) -> dict:
        fields = {
            "id": advert_id,
            "title": "Lead Dev",
            "company": {"display_name": "Acme"},
            "salary_min": 1000,
        }
        return {**fields, **overrides}

    nested_payload = {
        "a": {"b": {"c": {"d": [1, {"e": None}], "empty": {}}}},
        "text": '{"not": "nested"}',
    }
    responses = [
        (
            "20250707",
            200,
            {
                "results": [
                    make_record("1", description=EDGE_CASE_TEXT),
                    make_record(1),
                    make_record("1"),
                    None,
                    7,
                    "x",
                ]
            },
        ),
        (
            "20250707",
            200,
            {
                "results": [
                    make_record(
                        " 20 ",
                        salary_min="12.5",
                        extra=nested_payload,
                        tags=[],
                        note="",
                    )
                ]
            },
        ),
        (
            "20250707",
            200,
            {
                "results": [
                    make_record("x1"),
                    make_record(21, company="Acme"),
                    make_record(22, title="", remote=True),
                ]
            },
        ),
        (
            "20250101",
            200,
            {
                "results": [
                    make_record(2),
                    make_record(23, company=None),
                    make_record(None, location={}),
                ]
            },
        ),
        ("20250113", 200, {"results": [make_record(3, salary_min="NA")]}),
        ("20250714", 200, {"results": []}),
        ("20250714", 200, {"count": 3}),
        ("20250714", 200, {"results": "none"}),
        ("20250714", 200, [{"results": [make_record(24)]}]),
        ("20250714", 200, '{"results": [{"id": "25"}, {"id": "2'),
        ("20250714", 200, '{"results": [{"id": "26"}]} trailing words'),
        ("20250714", 200, "<html>closed</html>"),
        ("20250714", 200, None),
        ("20250714", 429, {"results": [make_record(27)]}),
        ("20250714", None, None),
    ]
    return [
        {
            "page_id": page_id,
            "collection_date": date,
            "search_country": "fr" if page_id % 4 else "zz",
            "search_query": "data engineer",
            "page_no": 1,
            "http_status": status,
            "body": (
                json.dumps(body, indent=page_id % 2 or None)
                if isinstance(body, (dict, list))
                else body
            ),
        }
        for page_id, (date, status, body) in enumerate(responses)
    ]


def _repo_snapshots() -> list[dict]:
    snapshots = [
        ("20250406", make_repository(1, stargazers_count="30", language="Go")),
        ("20250113", make_repository(1, stargazers_count=" 12 ")),
        (
            "20250210",
            make_repository(1, stargazers_count="11", full_name=" ANN/Tool1 "),
        ),
        ("20250210", make_repository(1, stargazers_count="12.0", language=" python ")),
        (
            "20250505",
            make_repository(1, stargazers_count="25", forks_count="3000000000"),
        ),
        ("20250113", make_repository(2, stargazers_count="99")),
        ("20250210", make_repository(2, stargazers_count="-2147483648", language=None)),
        (
            "20250230",
            make_repository(3, stargazers_count="25", language="C#", owner=None),
        ),
        (
            "20250113",
            make_repository(4, stargazers_count="10", language=" ", topics=None),
        ),
        (
            "20250113",
            make_repository(5, stargazers_count="1.2k", name=None, full_name=None),
        ),
        (
            "20250113",
            make_repository(
                6, stargazers_count="25", full_name="ann/tool1", pushed_at="soon"
            ),
        ),
        ("20250113", make_repository(None, stargazers_count="77")),
        ("20250113", make_repository(None, stargazers_count="25")),
    ]
    return [
        {
            "capture_id": capture_id,
            "collection_date": date,
            "search_language": "python",
            **fields,
        }
        for capture_id, (date, fields) in enumerate(snapshots)
    ]


def _repo_pages() -> list[dict]:
    pages = [
        (
            "20250505",
            "python",
            200,
            [
                make_repository(1, stargazers_count=5),
                None,
                make_repository(1, stargazers_count=2**40),
            ],
        ),
        (
            "20250101",
            "python",
            200,
            [
                make_repository(2, stargazers_count=1),
                make_repository(None, name="", owner=None),
            ],
        ),
        (
            "20250707",
            "c/c++ =",
            200,
            [
                make_repository(7, name=EDGE_CASE_TEXT, topics=[]),
                make_repository(8, topics=None),
            ],
        ),
        ("20250707", "go", 200, []),
        ("20250707", "go", 200, None),
        ("20250707", "rust", 403, [make_repository(9)]),
    ]
    metadata_columns = ("collection_date", "search_language", "http_status")
    rows = [
        {
            "page_id": page_id,
            "page_no": 1,
            **dict(zip(metadata_columns, page)),
            "body": {"total_count": 9, "items": page[-1]},
        }
        for page_id, page in enumerate(pages)
    ]
    return [*rows, {**rows[0], "page_id": 99, "body": None}]


def _survey_responses() -> list[dict]:
    responses = [
        (1, "France", "5", "50000", "Python; python ;;GO", "Rust;Go"),
        (1, "France", "5", "50000", "Python; python ;;GO", "Rust;Go"),
        (2, " France ", "Under 1 year", " 3e4 ", "golang;Go;C#", "NA"),
        (3, "france", "Over 50 years", "NaN", "NA", "Python"),
        (4, None, "100", "70000", None, None),
        (5, "", " 9 ", "0", "SQL", ""),
        (6, "NA", "NA", "NA", "Python;SQL", "SQL"),
        (7, None, None, "90000", "Python", "Zig"),
        (8, "United Kingdom", "12", "Infinity", EDGE_CASE_TEXT, "Python"),
        (9, "United Kingdom", "30", "81000", "C#;SQL", "C#"),
        (None, "France", "5", "1", "Cobol", "Cobol"),
    ]
    columns = ("responseid", "country", "yearscodepro", "convertedcompyearly")
    return [
        dict(zip((*columns, "languagehaveworkedwith", "languagewanttoworkwith"), row))
        for row in responses
    ]


def _events() -> list[dict]:
    week_seconds = 604_800
    repo_actor_pairs = [
        (repo, actor)
        for repo in ("a/one", "a/two", "B/three")
        for actor in ("bob", "cy", "x[bot]")
    ]
    return [
        *[make_event("1")] * 2,
        make_event("1", actor=None),
        make_event("2", seconds=1800),
        make_event("3", seconds=3601, repo="ANN/TOOL1"),
        make_event("4", "ForkEvent", seconds=10),
        make_event("5", "PullRequestEvent", seconds=10 + week_seconds),
        make_event("6", "ForkEvent", seconds=9.5),
        make_event("7", "ForkEvent", actor="bob", seconds=20),
        make_event("8", "PullRequestEvent", actor="bob", seconds=20),
        make_event("", None, None, ""),
        make_event("9", created_at="unknown"),
        make_event("10", created_at=None, source="poller"),
        make_event("11", "WatchEvent", created_at="2025-04-07T01:00:00+02:00"),
        make_event("12", "WatchEvent", actor="bob", created_at="2025-04-07T01:00:00"),
        make_event("13", repo=EDGE_CASE_TEXT * 40, actor="é"),
        *[
            make_event(f"2{i}", "WatchEvent", "hot/repo", f"fan{i % 3}", i * 360)
            for i in range(11)
        ],
        *[
            make_event(f"3{i}", repo=repo, actor=actor, seconds=i)
            for i, (repo, actor) in enumerate(repo_actor_pairs)
        ],
    ]


def _event_messages() -> list[dict]:
    edge_case_payloads = [
        None,
        b"",
        b"ping",
        b"{}",
        b"[]",
        b"null",
        b'{"event_id": null}',
        b'{"event_id": 1}',
        b'{"event_id": "4',
    ]
    edge_case_payloads += [
        b'[{"event_id": "40"}]',
        b'{"event_id": "41"} and more',
        b"{'event_id': '42'}",
        b'{"Event_Id": "43"}',
    ]
    payloads = [
        *[json.dumps(event).encode() for event in _events()],
        *edge_case_payloads,
    ]
    return [
        {
            "message_offset": 1000 - i,
            "sent_at": START + timedelta(seconds=600 + i % 2),
            "value": payload,
        }
        for i, payload in enumerate(payloads)
    ]


def _polled_events() -> list[dict]:
    base_event = {
        "id": "1",
        "type": "PushEvent",
        "repo": {"name": EDGE_CASE_TEXT},
        "actor": {"login": ""},
        "created_at": "x",
    }
    polled_at = START + timedelta(microseconds=7)
    return [{**base_event, "polled_at": polled_at}] * 2 + [
        {"repo": {"name": None}, "polled_at": START}
    ]


def _warehouse_members() -> list[dict]:
    companies = [
        (1, "Acme"),
        (1, "Acme"),
        (2, "Acme"),
        (2, "Zeta"),
        (3, " ACME "),
        (9, None),
        (None, "Acme\t"),
    ]
    other_dimensions = {
        "location": [(1, "Lyon"), (2, "b"), (3, "É"), (4, "Z")],
        "category": [(1, "IT"), (2, "IT")],
    }
    return [
        {"dimension": dimension, "member_id": member_id, "member_name": name}
        for dimension, members in {"company": companies, **other_dimensions}.items()
        for member_id, name in members
    ]


def _warehouse_jobs() -> list[dict]:
    facts = [
        (1, 1, 1, 1, 10.0, "2024-01-31T23:30:00-02:00"),
        (1, 1, 1, 1, 10.0, "2024-01-31T23:30:00-02:00"),
        (1, 3, 1, 2, NAN, "2024-05-01T00:00:00"),
        (2, 9, 2, None, INFINITY, "2024-03-03T00:00:00Z"),
        (40, 4, 9, 7, None, "2025-13-40T25:61:00Z"),
        (None, None, None, 1, -5.0, None),
        *[(3, 2, 1 + i % 4, 1, 20.0 + i, at(i)) for i in range(8)],
    ]
    columns = (
        "job_id",
        "company_id",
        "location_id",
        "category_id",
        "salary_min",
        "created_at",
    )
    titles = ("", EDGE_CASE_TEXT * 900, None)
    return [
        {**dict(zip(columns, fact)), "job_title": titles[i % 3]}
        for i, fact in enumerate(facts)
    ]


def _job_markets() -> list[dict]:
    markets = [
        ("fr", "France", "EUR", 1.25),
        ("gb", "United Kingdom", "GBP", 1.5),
        ("pl", "Poland", "PLN", 0.25),
    ]
    return [
        dict(zip(("search_country", "country_name", "currency", "usd_rate"), market))
        for market in markets
    ]


def _language_names() -> list[dict]:
    aliases = {
        "go": "go",
        "golang": "go",
        "python": "python",
        "java": "java",
        "c++": "cpp",
        "c#": "csharp",
    }
    return [
        {"spelling": spelling, "language": language}
        for spelling, language in aliases.items()
    ]


TABLE_BUILDERS = {
    "job_adverts": _job_adverts,
    "advert_pages": _advert_pages,
    "repo_snapshots": _repo_snapshots,
    "repo_pages": _repo_pages,
    "survey_responses": _survey_responses,
    "event_log": _events,
    "event_messages": _event_messages,
    "polled_events": _polled_events,
    "warehouse_members": _warehouse_members,
    "warehouse_jobs": _warehouse_jobs,
    "job_markets": _job_markets,
    "language_names": _language_names,
}


def write_edge_case_tables(
    reference_dir: str, output_dir: Path, with_rows: bool = True
) -> str:
    """Write all edge-case tables to `output_dir`, using the schemas of the tables in `reference_dir`."""
    for name, make_rows in TABLE_BUILDERS.items():
        schema = pyarrow.parquet.read_schema(f"{reference_dir}/{name}.parquet")
        table = pyarrow.Table.from_pylist(make_rows() if with_rows else [], schema)
        pyarrow.parquet.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
