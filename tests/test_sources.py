"""Tests that files and tables round-trip without data loss or duplicates, even after an interrupted write."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from talentlake.session import run_concurrently, configured
from talentlake.sources import files
from talentlake.sources.csv import read_csv, write_csv
from talentlake.sources.parquet import (
    Workspace,
    materialize,
    read_table,
    create_small_df,
    repartition_small_input,
)
from talentlake.sources.tables import BatchedTable, VersionedTable
from tests.awkward import EDGE_CASE_TEXT
from tests.support import assert_rows, inject_task_failure

KEY_VALUE_SCHEMA = "k string, v int"


def test_csv_round_trip_preserves_characters_and_reads_empty_string_as_null(
    spark, tmp_path
):
    texts = [
        EDGE_CASE_TEXT,
        " padded ",
        "\t",
        "#hash",
        '"',
        "back\\",
        "a\rb",
        "\n",
        "NA",
        "x" * 100_000,
    ]
    write_csv(
        create_small_df(
            spark, [(text, 1) for text in [*texts, "", None]], KEY_VALUE_SCHEMA
        ),
        str(tmp_path),
    )
    assert_rows(
        read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA),
        [(text, 1) for text in [*texts, None, None]],
    )


def test_csv_flattens_structs_and_serializes_arrays_as_json(spark, tmp_path):
    write_csv(
        spark.sql("SELECT named_struct('b', array('x', 'y,z')) AS a, 2 AS c"),
        str(tmp_path),
    )
    assert read_csv(spark, str(tmp_path)).first().asDict() == {
        "a.b": '["x","y,z"]',
        "c": 2,
    }


def test_csv_schema_matching_ignores_column_order_and_case(spark, tmp_path):
    path = tmp_path / "delivery.csv"
    path.write_bytes("﻿V,extra,K\r\n1,007,a\r\nNA,,b\r\n".encode())
    df = read_csv(spark, str(path), KEY_VALUE_SCHEMA)
    assert df.columns == ["v", "extra", "k"]
    assert_rows(df, [(1, "007", "a"), (None, None, "b")])
    with pytest.raises(ValueError, match="lacks the required columns w"):
        read_csv(spark, str(path), "k string, w string")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_table(spark, str(tmp_path / "nowhere"))


@pytest.mark.parametrize(("size", "is_dealt_out"), [(100, False), (20_000, True)])
def test_single_file_is_repartitioned_unless_tiny(spark, tmp_path, size, is_dealt_out):
    path = str(tmp_path / "50% of a day")
    spark.range(size, numPartitions=1).selectExpr(
        "sha(string(id)) AS text"
    ).write.parquet(path)
    result_df = repartition_small_input(read_table(spark, path))
    assert (result_df.rdd.getNumPartitions() > 1) == (
        is_dealt_out and spark.sparkContext.defaultParallelism > 1
    )
    assert result_df.count() == size


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = files.shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.OwnedFolder(spark, str(tmp_path))


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    df = create_small_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    table.add(df, "first")
    table.add(df, "first")
    with pytest.raises(Exception, match="made-up failure"):
        table.add(inject_task_failure(df), "second")
    assert table.batches() == ["first"]
    table.add(df, "second")
    assert_rows(table.read(), [("a", 1)] * 2)
    assert_rows(
        spark.read.parquet(str(tmp_path)), [("a", 1, "first"), ("a", 1, "second")]
    )
    table.reset()
    assert table.read().isEmpty()
    with pytest.raises(ValueError, match="named"):
        table.add(df, "../elsewhere")


def test_upsert_updates_and_deletes_rows_and_recovers_from_failed_write(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["k"])
    table.replace(
        create_small_df(spark, [("a", 1), ("b", 1), (None, 1)], KEY_VALUE_SCHEMA), 0
    )
    updates_df = create_small_df(spark, [("c", 2), (None, 2)], KEY_VALUE_SCHEMA)
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(inject_task_failure(updates_df), 1)
    assert table.next_version() == 1
    for _ in range(2):
        table.upsert(
            updates_df, 1, removed=create_small_df(spark, [("b",)], "k string")
        )
    assert_rows(table.read(), [("a", 1), ("c", 2), (None, 2)])
    assert_rows(table.read(before=1), [("a", 1), ("b", 1), (None, 1)])


def test_compaction_limits_folder_count_and_retains_folders_from_previous_runs(
    spark, tmp_path
):
    def open_table() -> VersionedTable:
        return VersionedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["k"], compact_after=2
        )

    open_table().upsert(create_small_df(spark, [("old", 0)], KEY_VALUE_SCHEMA), 0)
    table = open_table()
    for version in range(1, 9):
        table.upsert(
            create_small_df(spark, [(str(version % 2), version)], KEY_VALUE_SCHEMA),
            version,
        )
    assert_rows(table.read(), [("old", 0), ("0", 8), ("1", 7)])
    assert_rows(table.read(before=8), [("old", 0), ("0", 6), ("1", 7)])
    assert len(list(tmp_path.iterdir())) <= 5
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "version=000000000000-000000000000"
    ]


def test_compaction_skips_large_base_version_and_preserves_deletes(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["k"], compact_after=3
    )
    base_files = set(
        table.replace(
            spark.range(20_000).selectExpr("string(id) AS k", "0 AS v"), 0
        ).inputFiles()
    )
    for version in [*range(1, 8), 7]:
        deletes_df = create_small_df(spark, [(str(100 + version),)], "k string")
        table.upsert(
            create_small_df(spark, [(str(version % 2), version)], KEY_VALUE_SCHEMA),
            version,
            deletes_df,
        )
    active_files = set(table.read().inputFiles())
    assert base_files < active_files
    assert len({Path(file).parent for file in active_files}) <= 3
    assert_rows(table.read().filter("v > 0"), [("0", 6), ("1", 7)])
    assert table.read().count() == 20_000 - 7


def test_scoped_defaults_do_not_override_session_config_and_are_unset_on_exit(spark):
    unset_key = "spark.sql.variant.allowDuplicateKeys"
    with configured(spark, {unset_key: "true", "spark.sql.shuffle.partitions": "1"}):
        assert (
            spark.conf.get(unset_key),
            spark.conf.get("spark.sql.shuffle.partitions"),
        ) == ("true", "8")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: row_counts.append(spark.range(5).count())
        )
    assert row_counts == [5]


def test_workspace_deletes_intermediate_data_except_retained_results(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(files, "shared_folder", lambda _: str(tmp_path))
    with Workspace(spark) as workspace:
        unused_df = workspace.store(spark.range(2))
        intermediate_df = workspace.store(spark.range(3))
        workspace.free(unused_df, spark.range(2))
        retained_df = workspace.keep(intermediate_df.filter("id > 0"))
        assert len(list(tmp_path.glob("*/*"))) == 2
    assert len(list(tmp_path.glob("*/*"))) == 1
    assert_rows(retained_df, [(1,), (2,)])
