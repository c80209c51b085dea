"""Tests that streaming results match batch results regardless of arrival order, restarts and replayed batches.

All messages built here, including the malformed ones, are synthetic test data.
"""

import json
import os
import random
import time
from collections import Counter
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow
import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from talentlake import schemas
from talentlake.definitions import definition
from talentlake.inputs import input_path, read_cleaned, read_input
from talentlake.sources import tables
from talentlake.sources.database import Database
from talentlake.sources.parquet import read_stream, create_small_df
from talentlake.streaming import counts, patterns, queries, repositories
from talentlake.streaming.fanout import EventPipeline
from talentlake.streaming.handover import continue_counts
from talentlake.streaming.messages import parse_events
from talentlake.streaming.outputs import TRIGGER_ONCE, append_rows, await_all
from talentlake.streaming.topics import FolderTopic, KafkaTopic, open_topic
from tests.awkward import START, make_event
from tests.support import assert_rows, run_sql


def _upsert_repositories(spark, data_dir, source, path):
    table = repositories.open_repository_table(spark, path)
    repositories.seed_repositories(table, read_input(spark, data_dir, "repo_snapshots"))
    return repositories.upsert_page_stream(table, source).result().drop("list_position")


def _count_languages(spark, data_dir, source, path):
    repositories_df = read_cleaned(spark, data_dir, "repositories")
    return counts.count_by_language(
        parse_events(FolderTopic(source).read(spark)), repositories_df, path
    ).result()


def _run_archive_handover(spark, data_dir, source, path):
    return continue_counts(
        read_input(spark, data_dir, "event_log"), FolderTopic(source).read(spark), path
    ).result()


def _make_message_runner(job):
    return (
        lambda spark, _, source, path: job(FolderTopic(source).read(spark), path)
        .result()
        .drop("value")
    )


def _make_count_runner(key, **options):
    return _make_message_runner(
        lambda df, path: counts.count_events(parse_events(df), key, path, **options)
    )


def deliver(table: pyarrow.Table, folder: Path) -> None:
    folder.mkdir(exist_ok=True)
    filename = f"{len(list(folder.iterdir()))}.parquet"
    pyarrow.parquet.write_table(table, folder / f".{filename}")
    (folder / f".{filename}").rename(folder / filename)


def deliver_events(events: list[dict], folder: Path, offset: int = 0) -> None:
    messages = [
        {
            "message_offset": offset,
            "sent_at": START,
            "value": json.dumps(event).encode(),
        }
        for event in events
    ]
    deliver(pyarrow.Table.from_pylist(messages), folder)


def split_randomly(path: str, num_parts: int) -> list[pyarrow.Table]:
    table = pyarrow.parquet.read_table(path)
    shuffled_indices = random.Random(7).sample(range(len(table)), len(table))
    return [table.take(shuffled_indices[part::num_parts]) for part in range(num_parts)]


def delete_last_commits(folder: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just after a batch was written."""
    for commits_dir in folder.rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_invalid_utf8_duplicate_keys_and_non_string_values_parse_as_strings(spark):
    values = [
        b'{"event_id": "a\xffb"}',
        b'{"event_id": "1", "event_id": 2}',
        b'{"event_id": [true]}',
    ]
    parsed_df = parse_events(create_small_df(spark, list(zip(values)), "value binary"))
    assert_rows(parsed_df.select("event_id"), [("a�b",), ("2",), ("[true]",)])


def test_late_event_merges_two_stored_sessions(spark, tmp_path):
    session_sizes = []
    for seconds in ([0, 3600, 5401], [1800]):
        deliver_events(
            [make_event("1", seconds=second) for second in seconds], tmp_path / "topic"
        )
        sessions = patterns.track_sessions(
            FolderTopic(str(tmp_path / "topic")).read(spark), str(tmp_path / "out")
        )
        session_sizes.append(
            sorted(row.event_count for row in sessions.result().collect())
        )
    assert session_sizes == [[1, 1, 1], [1, 3]]


def test_late_events_are_quarantined_without_alerting(spark, tmp_path):
    deliver_events(
        [make_event("on time", seconds=-600), make_event("late", seconds=-600.5)],
        tmp_path / "topic",
    )
    messages_df = FolderTopic(str(tmp_path / "topic")).read(spark)
    alerts_df = patterns.track_bursts(
        messages_df, str(tmp_path / "out"), threshold=1
    ).result()
    assert_rows(alerts_df.select("event_count"), [(1,)] * 4)
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "late")).select("event_id"),
        [("late",)],
    )


def assert_heavy_hitters(
    rows, exact_counts: Counter, min_share: float, num_counters: int
) -> None:
    total = exact_counts.total()
    estimates = {row.repo_name: row.estimated_events for row in rows}
    assert {row.total_events for row in rows} == {total}
    assert {
        name for name, count in exact_counts.items() if count >= min_share * total
    } <= estimates.keys()
    assert all(
        0 <= exact_counts[name] - estimate <= total / num_counters
        for name, estimate in estimates.items()
    )
    assert all(
        exact_counts[name] >= (min_share - 1 / num_counters) * total
        for name in estimates
    )


def test_finds_all_heavy_hitters_with_limited_counters(spark, tmp_path):
    rng = random.Random(3)
    exact_counts = Counter()
    path = str(tmp_path / "out")
    for batch in range(3):
        names = [f"repo{int(rng.paretovariate(0.5)) + batch}" for _ in range(1500)]
        exact_counts.update(names)
        deliver_events(
            [make_event("1", repo=name) for name in [*names, None]], tmp_path / "topic"
        )
        stream = parse_events(FolderTopic(str(tmp_path / "topic")).read(spark))
        heavy_hitters = (
            counts.track_heavy_hitters(stream, path, share=0.06, counters=25)
            .result()
            .collect()
        )
        assert_heavy_hitters(heavy_hitters, exact_counts, 0.06, 25)
        delete_last_commits(tmp_path / "out")
    assert (
        counts.open_count_table(spark, path, "repo_name").read().count()
        <= 26
        < len(exact_counts)
    )


def test_sample_heavy_hitters_are_within_error_bounds(spark, sample_dir):
    _, rows = run_sql(definition("stream_repo_activity"), sample_dir)
    exact_counts = Counter({name: count for name, count in rows if name is not None})
    assert_heavy_hitters(
        queries.stream_busiest_repositories(spark, sample_dir).collect(),
        exact_counts,
        0.0005,
        10_000,
    )


def test_database_sink_added_later_is_backfilled(spark, lake, tmp_path):
    database = Database.in_process(spark)
    topic = FolderTopic(str(tmp_path / "topic"))
    for repo, sink in (("quiet", None), ("busy", database)):
        deliver_events([make_event("1", repo=repo)], tmp_path / "topic")
        EventPipeline(spark, lake).run(topic, sink)
    assert_rows(
        database.read(spark, "repository_activity"), [("quiet", 1), ("busy", 1)]
    )
    assert database.read(spark, "events").count() == 2


def test_subsequent_batches_emit_only_changed_counts(spark, tmp_path):
    for repos in (["a", "b"], ["a", "c"]):
        deliver_events(
            [make_event("1", repo=repo) for repo in repos], tmp_path / "topic"
        )
    stream = parse_events(
        FolderTopic(str(tmp_path / "topic"), {"maxFilesPerTrigger": "1"}).read(spark)
    )
    sizes = []
    output = counts.count_events(
        stream,
        "repo_name",
        str(tmp_path / "out"),
        after_batch=lambda df: sizes.append(df.count()),
    )
    assert_rows(output.result(), [("a", 2), ("b", 1), ("c", 1)])
    assert sizes == [2, 2]


def test_stored_timestamps_have_parquet_statistics_for_data_skipping(spark, tmp_path):
    deliver_events([make_event("1")], tmp_path / "topic")
    df = patterns.track_sessions(
        FolderTopic(str(tmp_path / "topic")).read(spark), str(tmp_path / "out")
    ).result()
    footers = [
        pyarrow.parquet.read_metadata(path)
        for path in (tmp_path / "out").rglob("part-*.parquet")
    ]
    end_columns = [
        footer.row_group(0).column(df.columns.index("session_end"))
        for footer in footers
        if footer.num_rows
    ]
    assert [column.statistics.max for column in end_columns] == [START]


def test_sink_failure_stops_all_streaming_queries(spark, lake, awkward_dir):
    database = MagicMock(Database)
    database.upsert.side_effect = ConnectionError("made-up outage")
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        EventPipeline(spark, lake).run(
            FolderTopic(input_path(awkward_dir, "event_messages")), database, "1 second"
        )
    assert not spark.streams.active


def test_running_query_updates_counts_as_messages_arrive(spark, tmp_path):
    deliver_events([make_event("1")], tmp_path / "topic")
    stream = parse_events(FolderTopic(str(tmp_path / "topic")).read(spark))
    output = counts.count_events(
        stream, "actor_login", str(tmp_path / "out"), every="200 milliseconds"
    )
    try:
        output.query.processAllAvailable()
        assert_rows(output.read(), [("ann", 1)])
        deliver_events([make_event("2")], tmp_path / "topic")
        deadline = time.monotonic() + 60
        while output.read().first().event_count < 2 and time.monotonic() < deadline:
            output.query.processAllAvailable()
        assert_rows(output.read(), [("ann", 2)])
    finally:
        output.query.stop()


def test_open_topic_parses_uris():
    servers = "a.invalid:9092,b.invalid:9092"
    assert open_topic(f"kafka://{servers}/events") == KafkaTopic(servers, "events")
    assert open_topic("hdfs:///topics/events") == FolderTopic("hdfs:///topics/events")
    with pytest.raises(ValueError, match="kafka://host:port/name"):
        open_topic("kafka://a.invalid:9092")


@pytest.mark.usefixtures("spark")
def test_kafka_reader_starts_from_earliest_offset():
    session = MagicMock()
    reader = session.readStream.format.return_value
    reader.options.return_value = reader
    KafkaTopic("a.invalid:9092", "events", {"maxOffsetsPerTrigger": "9"}).read(session)
    assert {
        key: value
        for call in reader.options.call_args_list
        for key, value in call.kwargs.items()
    } == {
        "kafka.bootstrap.servers": "a.invalid:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "9",
    }


def test_kafka_writer_sends_only_value_column():
    messages_df = MagicMock()
    KafkaTopic("a.invalid:9092", "events", {"kafka.acks": "all"}).writer(messages_df)
    messages_df.select.assert_called_once_with("value")
    format_mock = messages_df.select.return_value.writeStream.format
    format_mock.assert_called_once_with("kafka")
    expected_options = {
        "kafka.bootstrap.servers": "a.invalid:9092",
        "kafka.acks": "all",
        "topic": "events",
    }
    format_mock.return_value.options.assert_called_once_with(**expected_options)


@pytest.mark.parametrize(
    ("table", "schema"),
    [
        ("event_messages", schemas.MESSAGES),
        ("polled_events", schemas.POLLED_EVENTS),
        ("repo_pages", schemas.REPOSITORY_PAGES),
    ],
    ids=["messages", "polled events", "repository pages"],
)
def test_backdated_file_is_read_exactly_once_after_restart(
    spark, awkward_dir, tmp_path, table, schema
):
    parts = split_randomly(input_path(awkward_dir, table), 3)
    for index, part in enumerate(parts):
        deliver(part, tmp_path / "source")
        if index == 1:
            os.utime(
                tmp_path / "source" / "1.parquet", (time.time() - 30 * 86_400,) * 2
            )
        df = append_rows(
            read_stream(spark, str(tmp_path / "source"), schema),
            str(tmp_path / "out"),
            None,
        ).result()
    assert df.count() == sum(map(len, parts))


def make_deliveries_df(spark, *rows: tuple):
    padded_rows = [
        (event_id, event_type, None, None, None, None, offset)
        for event_id, event_type, offset in rows
    ]
    return create_small_df(
        spark, padded_rows, f"{schemas.EVENTS}, message_offset bigint"
    )


@pytest.mark.parametrize(
    ("job", "days"),
    [
        (patterns.track_sessions, {20, 21}),
        (patterns.track_answered_forks, {*range(20, 28), 40}),
        (patterns.track_bursts, {20, 40}),
    ],
)
def test_late_event_reads_only_affected_day_partitions(
    spark, tmp_path, monkeypatch, job, days
):
    read_paths = []
    original_read_folders = tables._read_folders

    def read_folders_spy(session, paths, schema):
        read_paths.extend(paths)
        return original_read_folders(session, paths, schema)

    monkeypatch.setattr(tables, "_read_folders", read_folders_spy)
    for batch in (range(40), (20, 40)):
        read_paths.clear()
        deliver_events(
            [make_event(str(day), "ForkEvent", seconds=day * 86_400) for day in batch],
            tmp_path / "topic",
        )
        await_all(
            job(
                FolderTopic(str(tmp_path / "topic")).read(spark), str(tmp_path / "out")
            ).query
        )
    assert not [path for path in read_paths if path.endswith("-000000000001")]
    first_day = int(START.timestamp()) // 86_400
    assert {
        int(path.rpartition("=")[2]) - first_day
        for path in read_paths
        if "/part=" in path
    } == days


def test_late_event_merges_into_multi_day_session(spark, tmp_path):
    for seconds in (range(0, 86_400, 1800), range(86_400, 5 * 86_400, 1800), [-1800]):
        deliver_events(
            [make_event("1", seconds=second) for second in seconds], tmp_path / "topic"
        )
        sessions = patterns.track_sessions(
            FolderTopic(str(tmp_path / "topic")).read(spark), str(tmp_path / "out")
        )
        counts_df = sessions.result().select("event_count")
    assert_rows(counts_df, [(5 * 48 + 1,)])


def test_restart_with_backlog_processes_events_exactly_once(spark, lake, tmp_path):
    for event_id in range(3):
        deliver_events([make_event(str(event_id))], tmp_path / "topic")
    topic = FolderTopic(str(tmp_path / "topic"), {"maxFilesPerTrigger": "1"})
    for trigger, expected_count in ((TRIGGER_ONCE, 1), (None, 3), (TRIGGER_ONCE, 3)):
        EventPipeline(spark, lake).run(topic, every=trigger)
        assert_rows(
            EventPipeline(spark, lake).summary().select("event_count"),
            [(expected_count,)] * 4,
        )


def test_archive_counts_are_published_before_first_message(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "topic").mkdir()
    _run_archive_handover(
        spark, awkward_dir, str(tmp_path / "topic"), str(tmp_path / "out")
    )
    published = pyarrow.parquet.read_table(
        tmp_path / "out" / "repositories"
    ).to_pydict()
    repo_names = pyarrow.parquet.read_table(input_path(awkward_dir, "event_log"))[
        "repo_name"
    ].to_pylist()
    assert sorted(published["event_count"]) == sorted(Counter(repo_names).values())
