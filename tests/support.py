"""Test helpers for order-independent DataFrame comparison and running reference SQL definitions."""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(table: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to naive UTC."""
    columns = [column.to_pylist() for column in table.toArrow().columns]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [f"{value:.8e}" for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(
    table: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = sorted(collect_rows(table), key=_sort_key)
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = [
            _values_match(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(table: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result."""
    columns, rows = run_sql(statement, data_dir)
    assert table.columns == columns
    assert_rows(table, rows)


def inject_task_failure(table: DataFrame) -> DataFrame:
    """Return a DataFrame whose tasks fail during execution, simulating an interrupted job."""
    return table.repartition(2).filter(
        F.assert_true(F.spark_partition_id() < 0, "made-up failure").isNull()
    )


def get_final_plan(table: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    table.collect()
    return (
        table._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(table: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle, last shuffle first."""

    def walk(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    table.collect()
    return list(walk(table._jdf.queryExecution().executedPlan()))


def submit_checks(
    checks: Mapping[Hashable, Callable[[], None]],
) -> dict[Hashable, Future]:
    """Run independent checks concurrently, since small Spark jobs leave most cores idle.

    Each test then calls `result()` on its own future, which re-raises any exception from the check.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {key: pool.submit(check) for key, check in checks.items()}


def get_selected_parameters(
    request: pytest.FixtureRequest, test_name: str
) -> list[dict]:
    """Return the parameters of each `test_name` case selected in the current pytest session."""
    return [
        item.callspec.params
        for item in request.session.items
        if item.originalname == test_name
    ]
