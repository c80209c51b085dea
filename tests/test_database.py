"""Test that database writes are atomic and exactly-once under task failures and retries."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from talentlake.sources.database import Database
from talentlake.sources.parquet import create_small_df
from tests.awkward import EDGE_CASE_TEXT
from tests.support import assert_rows, inject_task_failure

KEY_VALUE_SCHEMA = "k string, v int"


@pytest.fixture
def database(spark):
    """Yield an empty database and assert on teardown that no staging tables remain."""
    database = Database.in_process(spark)
    yield database
    assert (
        database.read(spark, "SYS.SYSTABLES")
        .filter("TABLENAME LIKE '%STAGING%'")
        .isEmpty()
    )


@pytest.fixture
def repeat_tasks(monkeypatch):
    """Return a function that simulates task retries by committing each of the next `num_writes` appends twice."""
    original_write = Database._write

    def simulate_retries(num_writes: int) -> None:
        remaining = iter(range(num_writes))

        def write_twice(self, df, table: str, mode: str) -> None:
            original_write(self, df, table, mode)
            if mode == "append" and next(remaining, None) is not None:
                original_write(self, df, table, mode)

        monkeypatch.setattr(Database, "_write", write_twice)

    return simulate_retries


def test_append_replace_and_partitioned_read(spark, database):
    rows = [("", 1), (None, 500), (EDGE_CASE_TEXT * 1000, None)]
    for _ in range(2):
        database.append({"pairs": create_small_df(spark, rows, KEY_VALUE_SCHEMA)})
    stored_df = database.read(spark, "pairs", split_by="v")
    assert stored_df.rdd.getNumPartitions() == database.connections
    assert_rows(stored_df, rows * 2)

    database.replace({"pairs": create_small_df(spark, [(7,)], "v int")})
    assert_rows(database.read(spark, "pairs"), [(None, 7)])
    database.replace(
        {"pairs": create_small_df(spark, [(8,)], "v int")}, keep_definition=False
    )
    assert_rows(database.read(spark, "pairs"), [(8,)])


def test_task_retry_does_not_duplicate_rows(spark, database, repeat_tasks):
    repeat_tasks(1)
    database.append(
        {"pairs": create_small_df(spark, [("a", 1), ("a", 1)], KEY_VALUE_SCHEMA)}
    )
    assert_rows(database.read(spark, "pairs"), [("a", 1), ("a", 1)])


def test_failed_replace_leaves_all_tables_unchanged(spark, database, repeat_tasks):
    old_df = create_small_df(spark, [("old", 1)], KEY_VALUE_SCHEMA)
    new_df = create_small_df(spark, [("new", 2)], KEY_VALUE_SCHEMA)
    database.append({"one": old_df, "two": old_df})
    with pytest.raises(Exception, match="made-up failure"):
        database.replace({"one": new_df, "two": inject_task_failure(new_df)})
    with pytest.raises(ValueError, match="lacks the columns w"):
        database.replace({"one": new_df, "two": new_df.withColumn("w", F.lit(1))})
    repeat_tasks(100)
    with pytest.raises(RuntimeError, match="exactly once"):
        database.replace({"one": new_df, "two": new_df})
    for name in ("one", "two"):
        assert_rows(database.read(spark, name), [("old", 1)])


def test_tables_with_foreign_keys_are_replaced_atomically(spark, database):
    database.execute(
        spark,
        "CREATE TABLE companies (company_id INTEGER PRIMARY KEY)",
        "CREATE TABLE jobs (company_id INTEGER REFERENCES companies (company_id))",
    )
    first_df, second_df = (
        spark.range(company_id, company_id + 1).toDF("company_id")
        for company_id in (1, 2)
    )
    for ids_df in (first_df, second_df):
        database.replace({"companies": ids_df, "jobs": ids_df})
    with pytest.raises(Exception, match="foreign key"):
        database.replace({"companies": first_df, "jobs": second_df})
    assert_rows(database.read(spark, "companies"), [(2,)])
    database.replace({"companies": first_df, "jobs": second_df}, keep_definition=False)
    assert_rows(database.read(spark, "companies"), [(1,)])


def test_upsert_affects_only_incoming_keys(spark, database):
    for rows in (
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), ("A", 2)],
        [(None, 3), ("", 3)],
        [("a ", 4)],
    ):
        database.upsert(
            create_small_df(spark, rows, KEY_VALUE_SCHEMA), "pairs", key="k"
        )
    assert_rows(
        database.read(spark, "pairs"),
        [("a", 2), ("A", 2), ("b", 1), (None, 3), ("", 3), ("a ", 4)],
    )


def test_append_batch_is_idempotent_after_partial_write_or_replay(
    spark, database, repeat_tasks
):
    batch_df = create_small_df(spark, [("a", 1), ("a", 1), ("b", 2)], KEY_VALUE_SCHEMA)
    for _ in range(2):
        database.prepare_batches(spark, "pairs", batch_df.schema)
    database.append(
        {
            "pairs": batch_df.limit(1).withColumns(
                {"stream_id": F.lit(7), "batch_id": F.lit(2)}
            )
        }
    )
    repeat_tasks(1)
    for stream_id, batch_id in ((7, 1), (7, 2), (7, 2), (8, 1)):
        database.append_batch(batch_df, "pairs", stream_id, batch_id)
    counts_df = database.read(spark, "pairs").groupBy("stream_id", "batch_id").count()
    assert_rows(counts_df, [(7, 1, 3), (7, 2, 3), (8, 1, 3)])


def test_new_or_recreated_table_skips_staging_copy(spark, database, monkeypatch):
    monkeypatch.setattr("talentlake.sources.database._Connection.copy", pytest.fail)
    database.append({"pairs": create_small_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)})
    database.replace(
        {"pairs": create_small_df(spark, [("b", 2)], KEY_VALUE_SCHEMA)},
        keep_definition=False,
    )
    assert_rows(database.read(spark, "pairs"), [("b", 2)])


def test_settings_load_from_spark_config_and_repr_hides_password(spark, settings):
    assert Database.from_settings(spark) is None
    # The URL and password are dummy test values.
    settings(
        {
            "spark.talentlake.jdbc.url": "jdbc:example://db.invalid",
            "spark.talentlake.jdbc.password": "invented",
        }
    )
    database = Database.from_settings(spark)
    assert (database.url, database.options) == (
        "jdbc:example://db.invalid",
        {"password": "invented"},
    )
    assert "invented" not in repr(database)
