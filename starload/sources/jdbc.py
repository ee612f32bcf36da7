"""JDBC tables with partitioned reads and appends that do not duplicate rows on task retries.

Statements use standard SQL supported by PostgreSQL and Derby. Database errors are always propagated.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from starload.schema import ColumnSpec, TableSpec
from starload.sources.scratch import new_scratch_path
from starload.sources.table import Table

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.starload.jdbc."
DEFAULT_CONNECTIONS = 8
_INSERT_BATCH_SIZE = 5000
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcConnection:
    """A database URL and its Spark JDBC options, such as ``user`` and ``password``."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(
        cls, spark: SparkSession, url: str | None = None
    ) -> JdbcConnection:
        """Build a connection from the ``spark.starload.jdbc.*`` settings. ``url`` overrides the configured URL.

        If neither URL is set, a local session gets a new embedded database visible only to its own process.
        """
        properties = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        configured_url = properties.pop("url", None)
        return cls(url or configured_url or _embedded_database_url(spark), properties)

    @property
    def is_derby(self) -> bool:
        """Whether the database is Derby, where Spark can store strings only in CLOB columns."""
        return self.url.startswith("jdbc:derby:")

    @property
    def options(self) -> dict[str, str]:
        """Options for Spark's JDBC data source. ``numPartitions`` limits concurrent connections."""
        defaults = {
            "numPartitions": str(DEFAULT_CONNECTIONS),
            "batchsize": str(_INSERT_BATCH_SIZE),
        }
        if self.is_derby:
            defaults["pushDownPredicate"] = "false"  # CLOB columns cannot be compared.
        else:
            defaults["fetchsize"] = str(
                _INSERT_BATCH_SIZE
            )  # Otherwise PostgreSQL buffers an entire partition.
        return {**defaults, **self.properties, "url": self.url}

    @contextmanager
    def open(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a ``java.sql.Connection`` for statements that Spark's reader and writer cannot execute."""
        properties = getattr(spark._jvm, "java.util.Properties")()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        if driver_class := self.properties.get("driver"):
            registry = getattr(
                spark._jvm,
                "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry",
            )
            registry.register(driver_class)
        with closing(
            getattr(spark._jvm, "java.sql.DriverManager").getConnection(
                self.url, properties
            )
        ) as conn:
            yield conn

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a statement in its own transaction."""
        with self.open(spark) as conn:
            conn.createStatement().execute(statement)

    def number(self, spark: SparkSession, query: str) -> int:
        """Run a scalar query and return its integer result, or 0 if it is null."""
        with self.open(spark) as conn, closing(
            conn.createStatement().executeQuery(query)
        ) as result_set:
            result_set.next()
            return result_set.getLong(1)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists. The name may be quoted or schema-qualified."""
        with self.open(spark) as conn:
            metadata = conn.getMetaData()
            fold_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            schema, _, name = (
                part.strip('"') if '"' in part else fold_case(part)
                for part in table.rpartition(".")
            )
            with closing(
                metadata.getTables(None, schema or conn.getSchema(), name, None)
            ) as result_set:
                while result_set.next():
                    if result_set.getString("TABLE_NAME") == name:
                        return True
        return False


def _embedded_database_url(spark: SparkSession) -> str:
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Executors cannot share an embedded database; set {SETTINGS_PREFIX}url"
        )
    db_path = urlparse(new_scratch_path(spark, "database")).path
    getattr(spark._jvm, "java.lang.System").getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_path}.log"
    )
    return f"jdbc:derby:{db_path};create=true"


def read_jdbc(
    spark: SparkSession,
    connection: JdbcConnection,
    table: str,
    slice_column: str | None = None,
) -> DataFrame:
    """Read an entire table, optionally range-partitioned on the integer column ``slice_column``.

    The first and last partitions are open-ended and the first includes nulls, so each row is read exactly once.
    """
    reader = spark.read.format("jdbc").options(**connection.options, dbtable=table)
    if slice_column:
        column = f'"{slice_column}"'
        lower, upper = (
            connection.number(spark, f"SELECT {agg}({column}) FROM {table}")
            for agg in ("MIN", "MAX")
        )
        reader = reader.options(
            partitionColumn=column, lowerBound=lower, upperBound=upper
        )
    return reader.load()


def truncate_jdbc(spark: SparkSession, connection: JdbcConnection, table: str) -> None:
    """Truncate a table, preserving its definition."""
    connection.execute(spark, f"TRUNCATE TABLE {table}")


def write_jdbc(rows: DataFrame, connection: JdbcConnection, table: str) -> None:
    """Append each row exactly once, matching columns by name. Create the table if it does not exist."""
    spark = rows.sparkSession
    if connection.has_table(spark, table) and _has_rows(spark, connection, table):
        append_in_one_transaction(rows, connection, table)
    else:
        _populate_empty_table(rows, connection, table)


def append_in_one_transaction(
    rows: DataFrame, connection: JdbcConnection, table: str
) -> None:
    """Write rows to a staging table in parallel, then copy them to the target with one ``INSERT ... SELECT``."""
    spark = rows.sparkSession
    staging_table = (
        "".join(table.rpartition(".")[:2]) + f"transit_{uuid.uuid4().hex[:12]}"
    )
    columns = ", ".join(f'"{name}"' for name in rows.columns)
    try:
        _populate_empty_table(rows, connection, staging_table)
        connection.execute(
            spark,
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
        )
    finally:
        if connection.has_table(spark, staging_table):
            connection.execute(spark, f"DROP TABLE {staging_table}")


def _has_rows(spark: SparkSession, connection: JdbcConnection, table: str) -> bool:
    return (
        connection.number(
            spark,
            f"SELECT COUNT(*) FROM (SELECT 1 AS one FROM {table} FETCH FIRST ROW ONLY) t",
        )
        > 0
    )


def _insert_in_parallel(
    rows: DataFrame, connection: JdbcConnection, table: str
) -> None:
    rows.write.format("jdbc").options(**connection.options, dbtable=table).mode(
        "append"
    ).save()


def _populate_empty_table(
    rows: DataFrame, connection: JdbcConnection, table: str
) -> None:
    """Write to an empty or missing table, leaving it either fully loaded or empty.

    Each task commits independently, so losing an executor just after a commit causes a retry that inserts
    duplicate rows. A row count check detects this, and the whole write is retried.
    """
    spark = rows.sparkSession
    expected_count = rows.count()
    for _ in range(_MAX_WRITE_ATTEMPTS):
        actual_count = None
        try:
            _insert_in_parallel(rows, connection, table)
            actual_count = connection.number(spark, f"SELECT COUNT(*) FROM {table}")
        finally:
            if actual_count != expected_count and connection.has_table(spark, table):
                connection.execute(
                    spark, f"DELETE FROM {table}"
                )  # Foreign key references would block TRUNCATE.
        if actual_count == expected_count:
            return
        logger.warning(
            "%s received %d rows instead of %d; writing it again",
            table,
            actual_count,
            expected_count,
        )
    raise RuntimeError(
        f"Could not write exactly {expected_count} rows to {table} in {_MAX_WRITE_ATTEMPTS} attempts"
    )


class JdbcTable(Table):
    """A JDBC table defined by ``spec``. The database generates ids and enforces constraints for all writers.

    Foreign keys are declared only for parent tables that exist at creation time. A table without an id column
    gets a hidden ``row_no`` identity column, so reads are partitioned evenly regardless of data skew.
    """

    generates_ids = True

    def __init__(
        self, spark: SparkSession, connection: JdbcConnection, spec: TableSpec
    ) -> None:
        super().__init__(spark, spec)
        self.connection = connection
        self._identity = spec.id_column or "row_no"

    def create(self) -> JdbcTable:
        if not self.connection.has_table(self.spark, self.spec.name):
            parents = [
                parent
                for parent in self.spec.parents
                if self.connection.has_table(self.spark, parent.name)
            ]
            self.connection.execute(self.spark, self.create_statement(parents))
        return self

    def create_statement(self, parents: Sequence[TableSpec] = ()) -> str:
        """Return the ``CREATE TABLE`` statement, with foreign keys to ``parents``."""
        definitions = [
            f'"{self._identity}" BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY',
            *map(self._definition, self.spec.value_columns),
            *(
                f'FOREIGN KEY ("{parent.id_column}") REFERENCES {parent.name}'
                for parent in parents
            ),
        ]
        return f"CREATE TABLE {self.spec.name} ({', '.join(definitions)})"

    def read(self) -> DataFrame:
        return read_jdbc(
            self.spark, self.connection, self.spec.name, self._identity
        ).select(*self.spec.names)

    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if needed. Explicitly provided ids are preserved."""
        table_name = self.create().spec.name
        if self.spec.id_column is None:
            write_jdbc(rows.select(*self.spec.names), self.connection, table_name)
        elif self.spec.id_column in rows.columns:
            write_jdbc(rows.select(*self.spec.names), self.connection, table_name)
            self._continue_ids()
        else:
            append_in_one_transaction(
                rows.select(*self.spec.value_names), self.connection, table_name
            )

    def truncate(self) -> None:
        truncate_jdbc(self.spark, self.connection, self.spec.name)

    def row_count(self) -> int:
        return self.connection.number(
            self.spark, f"SELECT COUNT(*) FROM {self.spec.name}"
        )

    def greatest_id(self) -> int:
        return self.connection.number(
            self.spark, f'SELECT MAX("{self._identity}") FROM {self.spec.name}'
        )

    def _continue_ids(self) -> None:
        restart_clause = (
            f'ALTER COLUMN "{self._identity}" RESTART WITH {self.greatest_id() + 1}'
        )
        self.connection.execute(
            self.spark, f"ALTER TABLE {self.spec.name} {restart_clause}"
        )

    def _definition(self, column: ColumnSpec) -> str:
        if column.data_type != "string":
            data_type = column.data_type.upper()
        elif self.connection.is_derby:
            data_type = "CLOB"
        else:
            data_type = f"VARCHAR({column.max_length})" if column.max_length else "TEXT"
        parts = [f'"{column.name}"', data_type]
        if column.default is not None:
            parts.append(f"DEFAULT {str(column.default).upper()}")
        if column.required:
            parts.append("NOT NULL")
        if column.name == self.spec.natural_key and data_type != "CLOB":
            parts.append("UNIQUE")
        return " ".join(parts)
