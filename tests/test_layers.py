"""Tests for data cleaning, indicators and table maintenance jobs."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from talentlake import schemas
from talentlake.inputs import read_bronze_inputs, read_input
from talentlake.plans import current_adverts, quality, silver
from talentlake.plans.event_archive import rewrite_archive
from talentlake.plans.event_expiry import EventLog
from talentlake.sources import files
from talentlake.sources.csv import write_csv
from talentlake.sources.parquet import read_table, create_small_df
from tests.support import assert_rows, get_final_plan, collect_rows


@pytest.fixture
def adverts(spark, awkward_dir):
    return read_input(spark, awkward_dir, "job_adverts")


def test_clean_jobs_drops_exact_duplicates_but_keeps_rows_from_other_searches(adverts):
    first_week_df = adverts.filter("id = 1 AND collection_date = '20250106'")
    assert_rows(
        silver.clean_jobs(first_week_df).select("salary_min"),
        [(40000.0,), (40000.0,), (41000.0,)],
    )


def test_clean_jobs_keeps_blank_company_and_drops_null_company(adverts):
    assert_rows(
        silver.clean_jobs(adverts.filter("id IN (5, 6, 8)")).select("company"),
        [("",), ("Acme\t",)],
    )


def test_incomplete_latest_snapshot_does_not_fall_back_to_older_snapshot(
    spark, awkward_dir
):
    assert silver.clean_repositories(
        read_input(spark, awkward_dir, "repo_snapshots").filter("id = 2")
    ).isEmpty()


def test_snapshots_without_capture_id_break_ties_by_content(spark, awkward_dir):
    same_day_df = (
        read_input(spark, awkward_dir, "repo_snapshots")
        .filter("id IS NULL")
        .drop("capture_id")
    )
    assert_rows(silver.clean_repositories(same_day_df).select("stars"), [(25,)])


def test_bronze_to_silver_writes_nothing_when_bronze_table_is_missing(
    spark, lake, adverts
):
    write_csv(adverts, f"{lake.bronze}/jobs")
    with pytest.raises(FileNotFoundError, match="repositories"):
        silver.bronze_to_silver(spark, lake.bronze, lake.silver)
    assert not Path(lake.silver).exists()


def test_quarantine_stores_rejected_rows_unchanged(spark, lake, awkward_dir):
    bronze = read_bronze_inputs(spark, awkward_dir)
    quality.quarantine_rejects(spark, bronze, lake.quarantine)
    for name, df in bronze.items():
        rejected_df = read_table(spark, f"{lake.quarantine}/{name}").select(*df.columns)
        assert rejected_df.exceptAll(df).isEmpty()
        assert rejected_df.count() + silver.CLEANERS[name](df).count() == df.count()


def test_merge_adverts_is_idempotent(spark, lake, adverts, awkward_dir):
    table = current_adverts.open_advert_table(spark, lake.silver)
    table.replace(current_adverts.latest_adverts(adverts), 0)
    fetched_df = current_adverts.get_latest_fetched_adverts(
        read_input(spark, awkward_dir, "advert_pages")
    )
    expected_outcomes = [
        (1, "updated"),
        (2, "stale"),
        (3, "updated"),
        (20, "inserted"),
        (22, "inserted"),
    ]
    assert_rows(current_adverts.merge_adverts(table, fetched_df), expected_outcomes)
    merged_rows = collect_rows(table.read())
    current_adverts.merge_adverts(table, fetched_df)
    assert_rows(table.read(), merged_rows)


def test_event_archive_writes_one_file_per_partition_and_quarantines_empty_ids(
    spark, lake, awkward_dir
):
    archived_df, messages_df = (
        read_input(spark, awkward_dir, name) for name in ("event_log", "event_messages")
    )
    first_run_rows = collect_rows(
        rewrite_archive(archived_df, messages_df, lake.silver, lake.quarantine)
    )
    assert_rows(
        rewrite_archive(archived_df, messages_df, lake.silver, lake.quarantine),
        first_run_rows,
    )
    assert [
        len(list(partition_dir.glob("part-*")))
        for partition_dir in Path(lake.silver).glob("event_date=*")
    ] == [1] * 5
    assert_rows(
        read_table(spark, lake.quarantine).select("event_id", "from_topic"),
        [("", False), ("", True)],
    )


def test_bronze_to_silver_counts_bronze_rows_during_write(
    spark, lake, awkward_dir, written
):
    bronze = read_bronze_inputs(spark, awkward_dir)
    for name, df in bronze.items():
        write_csv(df, f"{lake.bronze}/{name}")
    report_df = silver.bronze_to_silver(spark, lake.bronze, lake.silver)
    assert_rows(
        report_df.select("table_name", "bronze_rows"),
        [(name, df.count()) for name, df in bronze.items()],
    )
    assert "csv" not in get_final_plan(report_df).lower()
    assert len(written) == len(bronze)


def test_bronze_to_silver_counts_silver_rows_without_rereading_output(
    spark, lake, awkward_dir
):
    for name, df in read_bronze_inputs(spark, awkward_dir).items():
        write_csv(df, f"{lake.bronze}/{name}")
    assert silver.bronze_to_silver(spark, lake.bronze, lake.silver).inputFiles() == []


@pytest.mark.parametrize(
    "change",
    [
        pytest.param(lambda df: df.limit(0), id="no rows"),
        pytest.param(lambda df: df.union(df), id="rows twice"),
        pytest.param(
            lambda df: df.withColumns(
                {name: F.lit(None).cast(dtype) for name, dtype in df.dtypes}
            ),
            id="nulls",
        ),
    ],
)
def test_bronze_to_silver_reports_row_counts_when_overwriting_with_edge_case_data(
    spark, lake, awkward_dir, change
):
    original_tables = read_bronze_inputs(spark, awkward_dir)
    silver.write_silver(spark, original_tables, lake.silver)
    bronze = {name: change(df) for name, df in original_tables.items()}
    for name, df in bronze.items():
        write_csv(df, f"{lake.bronze}/{name}")
    report_df = silver.bronze_to_silver(spark, lake.bronze, lake.silver)
    valid_counts = {
        name: silver.CLEANERS[name](df).count()
        for name, df in silver.read_bronze(spark, lake.bronze).items()
    }
    assert {
        name: read_table(spark, f"{lake.silver}/{name}").count() for name in bronze
    } == valid_counts
    assert_rows(
        report_df,
        [(name, df.count(), valid_counts[name]) for name, df in bronze.items()],
    )


def make_deliveries_df(spark, *timestamps: str):
    return create_small_df(
        spark,
        [("1", "PushEvent", None, "ann", timestamp, None) for timestamp in timestamps],
        schemas.EVENTS,
    )


def test_expiry_drops_old_partitions_and_adds_late_events_to_totals(spark, lake):
    event_log = EventLog(spark, lake.event_log, lake.expired_events)
    retained_timestamps = ("2025-05-01T23:30:00-01:00", "unreadable")
    event_log.add(
        make_deliveries_df(
            spark, "2025-05-01T23:59:59Z", "2025-05-01T23:59:59Z", *retained_timestamps
        ),
        "first",
    )
    assert event_log.expire(date(2025, 5, 2)) == []
    for batch_id in ("first", "late", "late"):
        event_log.add(make_deliveries_df(spark, "2025-05-01"), batch_id)
        event_log.expire(date(2025, 5, 2))
    expected = [(date(2025, 5, 1), 3, 0), (date(2025, 5, 2), 0, 1), (None, 0, 1)]
    assert_rows(event_log.counts().drop("event_type", "repo_name"), expected)
    assert_rows(
        read_table(spark, lake.event_log).select(*schemas.EVENT_FIELDS),
        collect_rows(make_deliveries_df(spark, *retained_timestamps)),
    )


def test_expiry_retry_does_not_double_count_or_delete_unowned_directories(
    spark, lake, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    event_log = EventLog(spark, lake.event_log, lake.expired_events)
    event_log.add(make_deliveries_df(spark, "2025-05-01"), "first")
    monkeypatch.setattr(files.OwnedFolder, "remove_part", raise_interrupted)
    with pytest.raises(InterruptedError):
        event_log.expire(date(2025, 6, 1))
    restarted_log = EventLog(spark, lake.event_log, lake.expired_events)
    (leftover_path,) = restarted_log.expire(date(2025, 6, 1))
    assert leftover_path.endswith("event_date=2025-05-01") and files.exists(
        spark, leftover_path
    )
    assert_rows(
        restarted_log.counts().select("expired_events", "kept_events"), [(1, 0)]
    )
