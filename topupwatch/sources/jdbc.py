"""JDBC table access with parallel reads and writes, and atomic commits.

Spark's JDBC writer commits each task independently, so tasks write to a staging table and a single
transaction then copies its rows to the target. Small writes, such as a batch's offsets, use
prepared statements instead, so that a stream doesn't create a table every few seconds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StringType

# Maximum rows written without a staging table (string and integer columns only).
DIRECT_ROWS = 500


@dataclass(frozen=True)
class JdbcTable:
    """A database ``table`` at a JDBC ``url``. The JDBC driver must be on Spark's classpath.

    ``options`` are connection properties such as ``user`` and ``password``. ``columns`` maps
    DataFrame column names to database column names, where they differ.
    """

    spark: SparkSession
    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)

    def read(self, split_by: str | None = None, splits: int = 8) -> DataFrame:
        """Read with filter pushdown, in ``splits`` partitions on integer ``split_by`` if given."""
        df = self._load()
        if split_by:
            column = self.columns.get(split_by, split_by)
            low, high = df.agg(F.min(column), F.max(column)).first()
            if low is not None:
                df = self._load(
                    partitionColumn=column,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=splits,
                )
        return df.withColumnsRenamed(
            {db_name: name for name, db_name in self.columns.items()}
        )

    def append(self, df: DataFrame) -> None:
        """Insert the rows of ``df`` atomically."""
        self.upsert(df, keys=())

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` atomically, replacing existing rows that match on ``keys``."""
        db_fields = {column.name.lower(): column for column in self._load().schema}
        target_fields = {
            name: db_fields[self.columns.get(name, name).lower()] for name in df.columns
        }
        typed_df = df.select(
            *(col(n).cast(c.dataType).alias(c.name) for n, c in target_fields.items())
        )
        keys = [target_fields[key].name for key in keys]
        can_bind = all(
            isinstance(c.dataType, IntegralType | StringType)
            for c in target_fields.values()
        )
        if can_bind and len(rows := typed_df.take(DIRECT_ROWS + 1)) <= DIRECT_ROWS:
            self._upsert_directly(rows, typed_df.columns, keys)
        else:
            self._upsert_staged(typed_df, keys)

    def delete_equal(self, column: str, value: str | int) -> int:
        """Delete rows where ``column`` equals ``value`` and return the deleted row count."""
        db_columns = {name.lower(): name for name in self._load().columns}
        with self._transaction() as connection:
            name = self._quote(
                connection, db_columns[self.columns.get(column, column).lower()]
            )
            return self._execute(
                connection, f"DELETE FROM {self.table} WHERE {name} = ?", value
            )

    def _load(self, **options: str | int) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, dbtable=self.table
        )
        return reader.options(**self.options, **options).load()

    def _upsert_directly(
        self, rows: list[Row], columns: list[str], keys: list[str]
    ) -> None:
        with self._transaction() as connection:
            if keys:
                condition = " AND ".join(
                    f"{self._quote(connection, key)} = ?" for key in keys
                )
                for row in rows:
                    values = (row[key] for key in keys)
                    self._execute(
                        connection,
                        f"DELETE FROM {self.table} WHERE {condition}",
                        *values,
                    )
            columns_sql = ", ".join(self._quote(connection, name) for name in columns)
            insert_sql = f"INSERT INTO {self.table} ({columns_sql}) VALUES ({', '.join('?' * len(columns))})"
            for row in rows:
                self._execute(connection, insert_sql, *row)

    def _upsert_staged(self, df: DataFrame, keys: list[str]) -> None:
        expected_count = df.count()
        with self._staged(df, keys) as staging_table, self._transaction() as connection:
            quoted = {name: self._quote(connection, name) for name in df.columns}
            if keys:
                condition = " AND ".join(
                    f"s.{quoted[key]} = {self.table}.{quoted[key]}" for key in keys
                )
                exists_sql = (
                    f"EXISTS (SELECT 1 FROM {staging_table} s WHERE {condition})"
                )
                self._execute(
                    connection, f"DELETE FROM {self.table} WHERE {exists_sql}"
                )
            columns_sql = ", ".join(quoted.values())
            insert_sql = f"INSERT INTO {self.table} ({columns_sql}) SELECT {columns_sql} FROM {staging_table}"
            # A task that is lost just after committing is retried and stages duplicate rows.
            if self._execute(connection, insert_sql) != expected_count:
                raise RuntimeError(
                    f"staged rows were repeated or lost; {self.table} is unchanged"
                )

    @contextmanager
    def _staged(self, df: DataFrame, keys: Sequence[str]) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its name and drop it on exit."""
        staging_table = f"{self.table}_{uuid.uuid4().hex[:12]}"
        writer = df.write
        if string_keys := [
            key for key in keys if df.schema[key].dataType == StringType()
        ]:
            # Spark would create string columns as CLOB/TEXT, which some databases can't compare.
            column_types = ", ".join(f"`{name}` VARCHAR(255)" for name in string_keys)
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, staging_table, properties=dict(self.options))
        try:
            yield staging_table
        finally:
            with self._transaction() as connection:
                self._execute(connection, f"DROP TABLE {staging_table}")

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @staticmethod
    def _quote(connection: Any, name: str) -> str:
        quote_char = connection.getMetaData().getIdentifierQuoteString()
        return f"{quote_char}{name}{quote_char}"

    @staticmethod
    def _execute(connection: Any, sql: str, *values: str | int | None) -> int:
        with closing(connection.prepareStatement(sql)) as statement:
            for index, value in enumerate(values, start=1):
                statement.setObject(index, value)
            return statement.executeUpdate()
