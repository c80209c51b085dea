"""Read and write relational database tables over JDBC.

Spark commits each task separately, so a task that commits and then loses its executor writes duplicates when
retried. Every write therefore validates its row count and retries on a mismatch. Tasks write to a staging table,
which a single transaction renames or, if the target's definition must be preserved, copies into the target. Readers
never see a partial write. Streaming micro-batches are tagged with stream and batch IDs and need no staging.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talentlake.operators.constraints import ConstraintError
from talentlake.sources.parquet import cached, create_empty_df

_SETTING_PREFIX = "spark.talentlake.jdbc."
_STAGING_PREFIX = "talentlake_staging_"
_MAX_ATTEMPTS = 3

# SQLSTATE classes: data exception (22), constraint violation (23) and unknown identifier (42).
_REFUSED_ROW, _UNKNOWN_NAME = ("22", "23"), "42"

# The largest string type that Derby can compare or index.
_DERBY_TEXT = "VARCHAR(32672)"

_log = logging.getLogger(__name__)


def _get_sql_state(error: Py4JJavaError) -> str:
    """Return the SQLSTATE of a failed statement."""
    return error.java_exception.getSQLState() or ""


class _Connection:
    """A plain JDBC connection for statements that Spark's reader and writer cannot issue."""

    def __init__(self, spark: SparkSession, url: str, options: Mapping[str, str]):
        properties = spark._jvm.java.util.Properties()
        for key, value in options.items():
            properties.setProperty(key, value)
        self._jdbc = spark._jvm.java.sql.DriverManager.getConnection(url, properties)
        self._jdbc.setAutoCommit(False)
        self._statement = self._jdbc.createStatement()
        self._quote = self._jdbc.getMetaData().getIdentifierQuoteString()

    def columns(self, table: str) -> dict[str, str]:
        """Map the table's lowercase column names to quoted identifiers in the database's own casing."""
        metadata = self._statement.executeQuery(
            f"SELECT * FROM {table} WHERE 1 = 0"
        ).getMetaData()
        names = [
            metadata.getColumnName(index + 1)
            for index in range(metadata.getColumnCount())
        ]
        return {name.lower(): f"{self._quote}{name}{self._quote}" for name in names}

    def numbers(self, table: str, *aggregates: str, where: str = "1 = 1") -> list[int]:
        """Evaluate integer aggregates over the table, returning zero for null results."""
        result_set = self._statement.executeQuery(
            f"SELECT {', '.join(aggregates)} FROM {table} WHERE {where}"
        )
        result_set.next()
        return [result_set.getLong(index + 1) for index in range(len(aggregates))]

    def constraints(self, table: str) -> dict[str, tuple[str, str | None]]:
        """Map each constrained column to its constraint type and referenced table, all in lowercase."""
        metadata = self._jdbc.getMetaData()
        table_ref = (
            None,
            self._jdbc.getSchema(),
            table.upper() if metadata.storesUpperCaseIdentifiers() else table,
        )

        def iter_rows(result_set, *names: str) -> Iterator[list[str]]:
            while result_set.next():
                yield [(result_set.getString(name) or "").lower() for name in names]

        unique_columns = iter_rows(
            metadata.getIndexInfo(*table_ref, True, True), "COLUMN_NAME"
        )
        constraints = {column: ("unique", None) for (column,) in unique_columns}
        foreign_keys = iter_rows(
            metadata.getImportedKeys(*table_ref), "FKCOLUMN_NAME", "PKTABLE_NAME"
        )
        constraints |= {
            column: ("foreign_key", parent) for column, parent in foreign_keys
        }
        primary_keys = iter_rows(metadata.getPrimaryKeys(*table_ref), "COLUMN_NAME")
        return constraints | {
            column: ("primary_key", None) for (column,) in primary_keys
        }

    def execute(self, statement: str) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._statement.executeLargeUpdate(statement)

    def copy(self, source: str, target: str) -> int:
        """Insert all rows from `source` into `target`, matching columns by name, and return the row count."""
        source_cols = self.columns(source)
        target_cols = self.columns(target)
        if missing_cols := sorted(source_cols.keys() - target_cols.keys()):
            raise ValueError(
                f"The database table {target} lacks the columns {', '.join(missing_cols)}"
            )
        insert_cols = ", ".join(target_cols[name] for name in source_cols)
        try:
            return self.execute(
                f"INSERT INTO {target} ({insert_cols}) SELECT {', '.join(source_cols.values())} FROM {source}"
            )
        except Py4JJavaError as error:
            if _get_sql_state(error).startswith(_REFUSED_ROW):
                reason = error.java_exception.getMessage()
                raise ConstraintError(
                    f"The database refused a row of {target}: {reason}"
                ) from error
            raise

    def commit(self) -> None:
        """Commit the current transaction."""
        self._jdbc.commit()

    def close(self) -> None:
        """Roll back uncommitted changes and close the connection."""
        try:
            self._jdbc.rollback()
        finally:
            self._jdbc.close()


# Callback that deletes the rows a write replaces. Takes the connection, the target table and its staging table.
_ClearTableFn = Callable[[_Connection, str, str], object]


@dataclass(frozen=True)
class Database:
    """A JDBC database, defined by its URL, options such as `user` and `password`, and a connection limit."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self | None:
        """The database in `spark.talentlake.jdbc.url`, if any. Other keys with that prefix are its options."""
        options = {
            key.removeprefix(_SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(_SETTING_PREFIX)
        }
        url = options.pop("url", None)
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options, connections) if url else None

    @classmethod
    def in_process(cls, spark: SparkSession) -> Self:
        """Create an empty in-memory Derby database. Executors in other processes cannot access it."""
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        # Derby stores text as CLOB, which it cannot compare, so predicate pushdown is disabled. Its writers
        # contend for a single transaction log, so more than a few connections only reduce throughput.
        return cls(
            f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
            {"pushDownPredicate": "false"},
            connections=4,
        )

    @property
    def is_derby(self) -> bool:
        """Whether the database uses the Derby SQL dialect."""
        return self.url.startswith("jdbc:derby:")

    def text_type(self, comparable: bool) -> str:
        """Return the SQL type for unbounded text or, if `comparable`, the largest one usable as a key."""
        return "TEXT" if not self.is_derby else _DERBY_TEXT if comparable else "CLOB"

    def exists(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists."""
        with self._connect(spark) as connection:
            try:
                return bool(connection.columns(table))
            except Py4JJavaError as error:
                if _get_sql_state(error).startswith(_UNKNOWN_NAME):
                    return False
                raise

    def constraints(
        self, spark: SparkSession, table: str
    ) -> dict[str, tuple[str, str | None]]:
        """Map each constrained column to `primary_key`, `unique` or `foreign_key`, and any referenced table."""
        with self._connect(spark) as connection:
            return connection.constraints(table)

    def describe(
        self, spark: SparkSession, table: str, columns: Sequence[str]
    ) -> list[tuple]:
        """Return each column's name, constraint, referenced table, row count, null count and distinct count."""
        with self._connect(spark) as connection:
            quoted = connection.columns(table)
            constraints = connection.constraints(table)
            profiles = []
            for name in columns:
                counts = (
                    "COUNT(*)",
                    f"COUNT(*) - COUNT({quoted[name]})",
                    f"COUNT(DISTINCT {quoted[name]})",
                )
                profiles.append(
                    (
                        name,
                        *constraints.get(name, (None, None)),
                        *connection.numbers(table, *counts),
                    )
                )
        return profiles

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, optionally in parallel by range-partitioning on the numeric column `split_by`."""
        reader = spark.read.format("jdbc").options(**self._spark_options(table))
        if split_by is not None:
            with self._connect(spark) as connection:
                column = connection.columns(table)[split_by.lower()]
                lower_bound, upper_bound = connection.numbers(
                    table, f"MIN({column})", f"MAX({column})"
                )
            reader = reader.options(
                partitionColumn=split_by, lowerBound=lower_bound, upperBound=upper_bound
            )
        return reader.load()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements, such as DDL, in a single transaction."""
        with self._connect(spark) as connection:
            for statement in statements:
                connection.execute(statement)
            connection.commit()

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to each table, creating it if needed. List parent tables before those that reference them."""
        self._publish(tables, lambda *_: None)

    def replace(
        self, tables: Mapping[str, DataFrame], keep_definition: bool = True
    ) -> None:
        """Atomically overwrite all given tables. List parent tables before those that reference them.

        With `keep_definition`, column types, constraints and grants are preserved. Otherwise the staging tables
        are swapped in, which avoids writing each row twice.
        """
        self._publish(tables, _delete_all if keep_definition else None)

    def upsert(self, df: DataFrame, table: str, key: str) -> None:
        """Upsert rows using a null-safe match on the string column `key`. Other rows are left unchanged."""

        def to_comparable(column: str) -> str:
            # Derby cannot compare CLOBs, and ignores trailing spaces when comparing other string types.
            return (
                f"CAST({column} || '.' AS {_DERBY_TEXT})" if self.is_derby else column
            )

        def delete_matching_rows(
            connection: _Connection, served: str, staging: str
        ) -> None:
            target_key, staging_key = (
                connection.columns(name)[key.lower()] for name in (served, staging)
            )
            delete = f"DELETE FROM {served} WHERE"
            connection.execute(
                f"{delete} {to_comparable(target_key)} IN (SELECT {to_comparable(staging_key)} FROM {staging})"
            )
            connection.execute(
                f"{delete} {target_key} IS NULL AND EXISTS (SELECT 1 FROM {staging} WHERE {staging_key} IS NULL)"
            )

        self._publish({table: df}, delete_matching_rows)

    def prepare_batches(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> None:
        """Create the table for `append_batch` if it does not exist, with an index on the stream and batch IDs."""
        if self.exists(spark, table):
            return
        self._write(
            _add_batch_columns(create_empty_df(spark, schema), 0, 0),
            table,
            "errorifexists",
        )
        with self._connect(spark) as connection:
            index_name = f"{table.rpartition('.')[2]}_batch"
            quoted = connection.columns(table)
            connection.execute(
                f"CREATE INDEX {index_name} ON {table} ({quoted['stream_id']}, {quoted['batch_id']})"
            )
            connection.commit()

    def append_batch(
        self, df: DataFrame, table: str, stream_id: int, batch_id: int
    ) -> None:
        """Write a stream's micro-batch exactly once, replacing any rows left by an earlier attempt."""

        def count_batch_rows(delete_first: bool = False) -> int:
            with self._connect(df.sparkSession) as connection:
                quoted = connection.columns(table)
                batch_filter = f"{quoted['stream_id']} = {stream_id:d} AND {quoted['batch_id']} = {batch_id:d}"
                if delete_first:
                    connection.execute(f"DELETE FROM {table} WHERE {batch_filter}")
                    connection.commit()
                return connection.numbers(table, "COUNT(*)", where=batch_filter)[0]

        def try_write_batch() -> bool:
            # Count first, so that the cache is populated by all executors rather than by the few writer tasks.
            expected_count = batch_df.count()
            count_batch_rows(delete_first=True)
            self._write(batch_df, table, "append")
            return count_batch_rows() == expected_count

        with cached(_add_batch_columns(df, stream_id, batch_id)) as batch_df:
            _retry_until_exactly_once(try_write_batch, table)

    def _publish(
        self, tables: Mapping[str, DataFrame], clear_fn: _ClearTableFn | None
    ) -> None:
        if tables:
            _retry_until_exactly_once(
                lambda: self._try_to_publish(tables, clear_fn), ", ".join(tables)
            )

    def _try_to_publish(
        self, tables: Mapping[str, DataFrame], clear_fn: _ClearTableFn | None
    ) -> bool:
        """Stage and publish the tables. On a staging row count mismatch, return False without changing any target.

        Without `clear_fn`, existing targets are dropped. A dropped or missing target is replaced by its staging table.
        """
        spark = next(iter(tables.values())).sparkSession
        expected_counts = {name: [df.count()] for name, df in tables.items()}
        served = [name for name in tables if self.exists(spark, name)]
        with ExitStack() as stack:
            staging = {
                name: stack.enter_context(self._staged(df, name))
                for name, df in tables.items()
            }
            with self._connect(spark) as connection:
                if any(
                    connection.numbers(staging[name], "COUNT(*)")
                    != expected_counts[name]
                    for name in staging
                ):
                    return False
                for name in reversed(served):
                    (clear_fn or _drop_table)(connection, name, staging[name])
                for name in staging:
                    if clear_fn and name in served:
                        connection.copy(staging[name], name)
                    else:
                        rename_sql = (
                            "RENAME TABLE {} TO {}"
                            if self.is_derby
                            else "ALTER TABLE {} RENAME TO {}"
                        )
                        connection.execute(
                            rename_sql.format(staging[name], name.rpartition(".")[2])
                        )
                connection.commit()
        return True

    @contextmanager
    def _staged(self, df: DataFrame, target_table: str) -> Iterator[str]:
        """Write `df` to a new staging table and yield its name. The table is dropped on exit unless renamed."""
        spark, (schema, dot, _) = df.sparkSession, target_table.rpartition(".")
        staging_table = f"{schema}{dot}{_STAGING_PREFIX}{uuid.uuid4().hex}"
        try:
            self._write(df, staging_table, "append")
            yield staging_table
        finally:
            if self.exists(spark, staging_table):
                self.execute(spark, f"DROP TABLE {staging_table}")

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.format("jdbc").mode(mode).options(**self._spark_options(table)).save()

    def _spark_options(self, table: str) -> dict:
        defaults = {
            "numPartitions": self.connections,
            "batchsize": 5000,
            "fetchsize": 5000,
        }
        return {**defaults, **self.options, "url": self.url, "dbtable": table}

    def _connect(self, spark: SparkSession) -> closing[_Connection]:
        return closing(_Connection(spark, self.url, self.options))


def _delete_all(connection: _Connection, served: str, _: str) -> None:
    connection.execute(f"DELETE FROM {served}")


def _drop_table(connection: _Connection, served: str, _: str) -> None:
    connection.execute(f"DROP TABLE {served}")


def _retry_until_exactly_once(write_fn: Callable[[], bool], table_names: str) -> None:
    for attempt in range(1, _MAX_ATTEMPTS + 1):
        if write_fn():
            return
        _log.warning(
            "A repeated task doubled rows of %s in attempt %d", table_names, attempt
        )
    raise RuntimeError(f"The rows of {table_names} could not be written exactly once")


def _add_batch_columns(df: DataFrame, stream_id: int, batch_id: int) -> DataFrame:
    return df.withColumns(
        {
            "stream_id": F.lit(stream_id).cast("bigint"),
            "batch_id": F.lit(batch_id).cast("bigint"),
        }
    )
