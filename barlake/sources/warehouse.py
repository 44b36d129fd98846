"""The Gold layer in a SQL database, where transactions make each load atomic for readers."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from barlake.operators.targets import Targets
from barlake.schemas import BAR_KEY, DOUBLE, GOLD, TEXT, TIME
from barlake.scratch import unique_name
from barlake.sources.tables import empty_frame

_SQL_TYPES = {TEXT: "VARCHAR(255)", TIME: "TIMESTAMP", DOUBLE: "DOUBLE PRECISION"}
_TIMESTAMP_COLUMNS = [column.name for column in GOLD if column.dataType == TIME]
_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class Warehouse:
    """The Gold table in a database with standard SQL and transactional DDL, such as PostgreSQL.

    The JDBC driver jar must be on the classpath. At most ``connections`` tasks connect concurrently.
    Timestamps are transferred as strings and cast in the database, as JDBC would shift them by the JVM's time zone.
    """

    spark: SparkSession
    url: str
    table: str = "gold_metrics"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", self.table, re.ASCII):
            raise ValueError(f"{self.table!r} is not a plain table name")

    def table_names(self) -> set[str]:
        """Return the lowercase names of the tables in the connection's schema."""
        with self._transaction() as statement:
            connection = statement.getConnection()
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            names = set()
            while result_set.next():
                names.add(result_set.getString("TABLE_NAME").lower())
            return names

    def read(self, targets: Targets | None = None) -> DataFrame:
        """Read the table, or only ``targets``, in parallel by timestamp range. A missing table reads as empty."""
        if self.table.lower() not in self.table_names():
            return empty_frame(self.spark, GOLD)
        select_exprs = (
            (
                f'CAST("{name}" AS VARCHAR(32)) AS "{name}"'
                if name in _TIMESTAMP_COLUMNS
                else f'"{name}"'
            )
            for name in GOLD.names
        )
        subquery = f'(SELECT {", ".join(select_exprs)}, "ts" AS "position" FROM {self.table}) published'
        raw_df = self._parallel_reader().option("dbtable", subquery).load()
        typed_df = raw_df.select(
            *(col(column.name).cast(column.dataType) for column in GOLD)
        )
        return typed_df if targets is None else targets.select(typed_df, spread_by="ts")

    def recover(self) -> list[str]:
        """Return no orphaned paths, since the database rolls back a killed job's open transaction."""
        return []

    def replace(
        self,
        df: DataFrame,
        targets: Targets | None = None,
        even_by_nothing: bool = False,
    ) -> int:
        """Overwrite the rows for ``targets``, or the whole table, with ``df`` and return the inserted row count.

        Executors write to uniquely named staging tables. A single transaction then deletes the old rows, inserts the
        new ones and drops the staging tables. Empty input is a no-op unless ``even_by_nothing`` is set. Any error,
        such as a primary key violation, triggers a rollback and is re-raised.
        """
        self._create_if_missing()
        staged_rows = f"staged_rows_{unique_name()}"
        staged_targets = f"staged_targets_{unique_name()}"
        timestamp_strings = {
            name: coalesce(col(name).cast("string"), lit(""))
            for name in _TIMESTAMP_COLUMNS
        }
        staging_tables = {
            staged_rows: df.select(*GOLD.names).withColumns(timestamp_strings)
        }
        delete_sql = f"DELETE FROM {self.table}"
        if targets is not None:
            staging_tables[staged_targets] = targets.table
            delete_sql += f' WHERE "ticker" IN (SELECT "ticker" FROM {staged_targets})'
        try:
            for name, staging_df in staging_tables.items():
                self._write(staging_df, name)
            with self._transaction() as statement:
                inserted_count = 0
                if even_by_nothing or _fetch_first_row(
                    statement, f"SELECT 1 FROM {staged_rows} FETCH FIRST 1 ROWS ONLY"
                ):
                    # Serialize concurrent loads; otherwise neither would delete the other's new rows.
                    statement.execute(f"LOCK TABLE {self.table} IN EXCLUSIVE MODE")
                    statement.executeLargeUpdate(delete_sql)
                    inserted_count = statement.executeLargeUpdate(
                        self._insert_from(staged_rows)
                    )
                for name in staging_tables:
                    statement.execute(f"DROP TABLE {name}")
            return inserted_count
        except Exception:
            for name in staging_tables:
                with suppress(Py4JJavaError), self._transaction() as statement:
                    statement.execute(f"DROP TABLE {name}")
            raise

    def _insert_from(self, staging_table: str) -> str:
        """Build the INSERT. DISTINCT deduplicates rows from tasks that committed but reran after executor loss."""
        select_exprs = (
            (
                f"""CAST(NULLIF("{name}", '') AS TIMESTAMP)"""
                if name in _TIMESTAMP_COLUMNS
                else f'"{name}"'
            )
            for name in GOLD.names
        )
        return f"INSERT INTO {self.table} ({_quote_identifiers(GOLD.names)}) SELECT DISTINCT {', '.join(select_exprs)} FROM {staging_table}"

    def _create_if_missing(self) -> None:
        if self.table.lower() in self.table_names():
            return
        column_defs = ", ".join(
            f'"{column.name}" {_SQL_TYPES[column.dataType]}{" NOT NULL" if column.name in BAR_KEY else ""}'
            for column in GOLD
        )
        with self._transaction() as statement:
            statement.execute(
                f"CREATE TABLE {self.table} ({column_defs}, PRIMARY KEY ({_quote_identifiers(BAR_KEY)}))"
            )
            # Partitioned JDBC reads filter by timestamp range.
            statement.execute(
                f'CREATE INDEX {self.table}_by_time ON {self.table} ("ts")'
            )

    def _write(self, df: DataFrame, table: str) -> None:
        string_column_types = ", ".join(
            f"{name} {_SQL_TYPES[TEXT]}"
            for name, dtype in df.dtypes
            if dtype == "string"
        )
        df.write.options(
            numPartitions=self.connections,
            batchsize=_BATCH_ROWS,
            createTableColumnTypes=string_column_types,
        ).jdbc(self.url, table, properties=dict(self.properties))

    def _parallel_reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=_BATCH_ROWS, **self.properties
        )
        with self._transaction() as statement:
            min_ts, max_ts = _fetch_first_row(
                statement, f'SELECT MIN("ts"), MAX("ts") FROM {self.table}'
            )
        if min_ts is None:
            return reader
        return reader.options(
            partitionColumn="position",
            lowerBound=min_ts,
            upperBound=max_ts,
            numPartitions=self.connections,
        )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _fetch_first_row(statement: JavaObject, query: str) -> list[str | None] | None:
    result_set = statement.executeQuery(query)
    try:
        column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
        return (
            [result_set.getString(index) for index in column_indexes]
            if result_set.next()
            else None
        )
    finally:
        result_set.close()


def _quote_identifiers(names: list[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
