"""Test ingestion of API pages and survey files into the raw and bronze layers."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from talentlake import schemas
from talentlake.inputs import read_input
from talentlake.plans import advert_pages, queries, repository_pages
from talentlake.plans.refresh import refresh_lake
from talentlake.plans.survey_snapshots import ingest_delivery
from talentlake.sources.csv import read_csv
from talentlake.sources.parquet import create_small_df
from tests.support import assert_rows, inject_task_failure, collect_rows

SURVEY_HEADER = (
    "ResponseId,Country,Employment,RemoteWork,DevType,YearsCodePro,ConvertedCompYearly,"
    "LanguageHaveWorkedWith,LanguageWantToWorkWith,Industry,Age\n"
)


def make_pages_df(spark, *days_and_bodies):
    rows = [
        (page_id, day, "fr", "data analyst", 1, 200, body)
        for page_id, (day, body) in enumerate(days_and_bodies)
    ]
    tag_schema = "collection_date string, search_country string, search_query string"
    return create_small_df(
        spark,
        rows,
        f"page_id bigint, {tag_schema}, page_no int, http_status int, body string",
    )


def load_json_documents(directory: str) -> list[dict]:
    texts = [
        text
        for path in Path(directory).rglob("part-*")
        for text in path.read_text().split("\n\n")
    ]
    return [json.loads(text) for text in texts if text]


def test_raw_adverts_stay_nested_and_rerun_overwrites_only_its_partition(spark, lake):
    body = '{"results": [{"id": "1", "company": {"display_name": "Acme"}, "search_country": "overruled"}]}'
    advert_pages.collect_adverts(
        make_pages_df(spark, ("20250101", body), ("20250102", body)),
        lake.raw,
        lake.bronze,
    )
    advert_pages.collect_adverts(
        make_pages_df(spark, ("20250102", "<html>")), lake.raw, lake.bronze
    )

    (page,) = load_json_documents(
        f"{lake.raw}/jobs/collection_date=20250101/content=pages"
    )
    tags = {
        "search_country": "fr",
        "search_query": "data analyst",
        "collection_date": "20250101",
    }
    assert page["results"] == [{"id": "1", "company": {"display_name": "Acme"}, **tags}]
    (summary,) = load_json_documents(
        f"{lake.raw}/jobs/collection_date=20250101/content=summary"
    )
    assert (summary["source"], summary["countries"], summary["total_results"]) == (
        "adzuna",
        ["fr"],
        1,
    )
    assert [
        item["total_results"]
        for item in load_json_documents(f"{lake.raw}/jobs/collection_date=20250102")
    ] == [0, 0]
    assert read_csv(spark, f"{lake.bronze}/jobs", schemas.BRONZE["jobs"]).isEmpty()


def test_bronze_preserves_fields_with_edge_case_names(spark, lake):
    edge_case_json = '{"title": "first", "title": "last", "Title": "twin", "": 1, "a`b, c": {"d": true}}'
    body = '{"results": [' + edge_case_json + ', {"z": [], "never": null}]}'
    advert_pages.collect_adverts(
        make_pages_df(spark, ("20250101", body)), lake.raw, lake.bronze
    )
    bronze_df = read_csv(spark, f"{lake.bronze}/jobs", schemas.BRONZE["jobs"]).drop(
        *advert_pages.SEARCH_TAGS
    )
    populated_fields = [
        {name: value for name, value in row.asDict().items() if value}
        for row in bronze_df.collect()
    ]
    assert populated_fields == [
        {"title": "last", "Title#": "twin", "#": "1", "a`b, c.d": "true"},
        {"z": "[]"},
    ]
    assert "never" in bronze_df.columns


def test_bronze_is_not_written_when_raw_write_fails(spark, lake, awkward_dir, tmp_path):
    (tmp_path / "blocked").touch()
    collectors = {
        "advert_pages": advert_pages.collect_adverts,
        "repo_pages": repository_pages.collect_repositories,
    }
    for name, collect in collectors.items():
        with pytest.raises(Exception, match="blocked"):
            collect(
                read_input(spark, awkward_dir, name),
                str(tmp_path / "blocked"),
                lake.bronze,
            )
    assert not Path(lake.bronze).exists()


def test_replay_rebuilds_bronze_adverts_for_all_dates_or_date_range(
    spark, lake, awkward_dir
):
    advert_pages.collect_adverts(
        read_input(spark, awkward_dir, "advert_pages"), lake.raw, lake.bronze
    )
    original_df = read_csv(spark, f"{lake.bronze}/jobs", as_text=True)
    advert_pages.replay_raw(spark, lake.raw, f"{lake.root}/recovered")
    recovered_df = read_csv(spark, f"{lake.root}/recovered/jobs", as_text=True)
    assert recovered_df.columns == original_df.columns
    assert_rows(recovered_df, collect_rows(original_df))
    january_df = advert_pages.replay_raw(
        spark, lake.raw, lake.bronze, first_date="20250102", last_date="20250131"
    )
    assert_rows(january_df, [("20250113", 1, 1, 1)])


@pytest.mark.parametrize(
    ("last_date", "message"),
    [("2025-07-31", "YYYYMMDD"), ("20150731", "holds nothing")],
)
def test_invalid_date_range_does_not_write_bronze(
    spark, lake, awkward_dir, last_date, message
):
    advert_pages.land_raw(
        advert_pages.decode(read_input(spark, awkward_dir, "advert_pages")), lake.raw
    )
    with pytest.raises(ValueError, match=message):
        advert_pages.replay_raw(spark, lake.raw, lake.bronze, last_date=last_date)
    assert not Path(lake.bronze).exists()


def test_reingesting_date_removes_stale_language_partitions(spark, lake, awkward_dir):
    pages_df = read_input(spark, awkward_dir, "repo_pages")
    repository_pages.land_raw(pages_df, lake.raw)
    repository_pages.land_raw(pages_df.filter("search_language = 'go'"), lake.raw)
    replayed_df = repository_pages.replay_raw(
        spark, lake.raw, lake.bronze, first_date="20250505"
    )
    assert_rows(
        replayed_df,
        [("20250505", "python", 2, 2, 1, 5 + 2**40), ("20250707", "go", 0, 0, 0, 0)],
    )
    assert (
        read_csv(
            spark, f"{lake.bronze}/repositories", schemas.BRONZE["repositories"]
        ).count()
        == 2
    )


def test_raw_repository_documents_are_indented_and_include_item_count(
    spark, lake, awkward_dir
):
    repository_pages.land_raw(
        read_input(spark, awkward_dir, "repo_pages").filter("page_id = 1"), lake.raw
    )
    partition_dir = (
        f"{lake.raw}/repositories/collection_date=20250101/search_language=python"
    )
    (document,) = load_json_documents(partition_dir)
    assert document["metadata"]["total_items_collected"] == len(document["items"]) == 2
    assert (
        next(Path(partition_dir).glob("part-*"))
        .read_text()
        .startswith('{\n  "metadata"')
    )


def test_run_without_repositories_leaves_bronze_unchanged(spark, lake, awkward_dir):
    pages_df = read_input(spark, awkward_dir, "repo_pages")
    for input_df in (pages_df, pages_df.withColumn("http_status", F.lit(503))):
        repository_pages.collect_repositories(input_df, lake.raw, lake.bronze)
        assert (
            read_csv(
                spark, f"{lake.bronze}/repositories", schemas.BRONZE["repositories"]
            ).count()
            == 6
        )


def test_bronze_contains_latest_survey_snapshot(spark, lake, tmp_path):
    survey_path = tmp_path / "survey.csv"
    for day, country in [
        ("20250721", "Replaced"),
        ("20250721", "Latest"),
        ("20250714", "Earlier"),
    ]:
        survey_path.write_text(f"{SURVEY_HEADER}1,{country},,,,,NA,,,,30\n")
        bronze_df = ingest_delivery(spark, str(survey_path), lake.raw, lake.bronze, day)
    assert_rows(
        bronze_df.select("responseid", "country", "Age", "collection_date"),
        [(1, "Latest", "30", "20250721")],
    )
    assert len(list(Path(lake.raw, "survey").iterdir())) == 2


def test_missing_survey_file_raises_without_writing(spark, lake, tmp_path):
    with pytest.raises(FileNotFoundError, match="Survey delivery not found"):
        ingest_delivery(spark, str(tmp_path / "survey.csv"), lake.raw, lake.bronze)
    assert not Path(lake.root).exists()


def test_record_exceeding_column_limit_is_ingested_without_data_loss(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(advert_pages, "MAX_COLUMNS", 20)
    wide_record = {f"f{index}": str(index) for index in range(10_001)} | {
        "other_fields": "own",
        "z": {"y": "deep"},
    }
    bodies = [
        json.dumps({"results": results})
        for results in ([{"id": "1", "usual": "x"}] * 2, [{"id": "2", **wide_record}])
    ]
    pages_df = make_pages_df(spark, *[("20250707", body) for body in bodies])
    advert_pages.collect_adverts(pages_df, lake.raw, lake.bronze)
    normal_row, _, wide_row = sorted(
        read_csv(spark, f"{lake.bronze}/jobs", as_text=True).collect(),
        key=lambda row: row.id,
    )
    assert (normal_row.usual, normal_row.other_fields) == ("x", None)
    actual = wide_row.asDict() | {
        entry["field"]: entry["value"] for entry in json.loads(wide_row.other_fields)
    }
    assert actual["z.y"] == wide_record.pop("z")["y"]
    assert wide_record.items() <= actual.items()
    usage_df = advert_pages.summarize_field_usage(
        advert_pages.explode_adverts(advert_pages.decode(pages_df))
    )
    assert advert_pages.compute_field_coverage(usage_df).count() == 10_005


def test_schema_drift_report_writes_all_records_with_merged_schema(
    spark, tmp_path, written
):
    bodies = [
        '{"results": [{"id": 1, "a": {"b": 2}}]}',
        '{"results": [{"c": [3], "d": null}]}',
    ]
    days_and_bodies = zip(("20250707", "20250714"), bodies)
    make_pages_df(spark, *days_and_bodies).write.parquet(
        str(tmp_path / "advert_pages.parquet")
    )
    queries.advert_schema_drift(spark, str(tmp_path))
    assert "d" not in written[-1].columns
    assert_rows(
        written[-1].select("id", "`a.b`", "c"), [("1", "2", None), (None, None, "[3]")]
    )


def test_raw_ingestion_failure_in_one_source_prevents_all_bronze_writes(
    spark, lake, awkward_dir, tmp_path
):
    (tmp_path / "survey.csv").write_text(SURVEY_HEADER)
    advert_pages_df, repo_pages_df = (
        read_input(spark, awkward_dir, name) for name in ("advert_pages", "repo_pages")
    )
    with pytest.raises(Exception, match="made-up failure"):
        refresh_lake(
            inject_task_failure(advert_pages_df),
            repo_pages_df,
            str(tmp_path / "survey.csv"),
            lake,
        )
    assert [path.name for path in Path(lake.root).iterdir()] == ["raw"]
