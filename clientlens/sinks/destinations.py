"""Parquet and JDBC destinations for reading and overwriting tables by name."""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Protocol
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Row, SparkSession

from clientlens import files
from clientlens.errors import LoadError, SettingError
from clientlens.settings import ENV_PREFIX
from clientlens.workspace import generate_run_path, persist_tables

log = logging.getLogger(__name__)

JDBC_BATCH_SIZE = 10_000
MAX_LOAD_ATTEMPTS = 3

# Partition column types for parallel JDBC reads, in order of preference.
PARTITION_COLUMN_TYPES = ("date", "bigint")

# Databases that quote identifiers with backticks instead of the standard double quotes.
BACKTICK_URLS = ("jdbc:mysql:", "jdbc:mariadb:")

STAGING_SUFFIX = "_Staging"

# Table rename templates, with overrides for dialects that do not support the default syntax.
DEFAULT_RENAME_SQL = "ALTER TABLE {old} RENAME TO {bare}"
RENAME_SQL_BY_DIALECT = {
    "derby": "RENAME TABLE {old} TO {bare}",
    "db2": "RENAME TABLE {old} TO {bare}",
    "mysql": "RENAME TABLE {old} TO {new}",
    "mariadb": "RENAME TABLE {old} TO {new}",
    "sqlserver": "EXEC sp_rename '{old}', '{bare}'",
}


class Destination(Protocol):
    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace the table and return its new contents."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table's current contents."""


@dataclass(frozen=True)
class ParquetDestination:
    """One Parquet directory per table under ``root``, on any file system accessible to Spark."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def staging(self, table: str) -> str:
        return self.path(f"_staging/{table}")

    def former_versions(self, spark: SparkSession, table: str) -> list[str]:
        archive_dir = self.path(f"_replaced/{table}")
        return [
            f"{archive_dir}/{name}" for name in files.list_directory(spark, archive_dir)
        ]

    @contextmanager
    def replacing(self, spark: SparkSession, table: str) -> Iterator[str]:
        """Yield a staging path to overwrite, and move it to the table path if the block succeeds.

        The previous version is archived for rollback under the UTC timestamp of its replacement.
        """
        yield self.staging(table)
        if files.exists(spark, self.path(table)):
            version = (
                f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
            )
            files.rename(
                spark, self.path(table), self.path(f"_replaced/{table}/{version}")
            )
        files.rename(spark, self.staging(table), self.path(table))

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        with self.replacing(df.sparkSession, table) as staging_path:
            df.write.mode("overwrite").parquet(staging_path)
        return df.sparkSession.read.schema(df.schema).parquet(self.path(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))


@dataclass(frozen=True)
class JdbcDestination:
    """A JDBC database, using at most ``connections`` connections to read or write each table.

    ``options`` are passed through to Spark's JDBC data source.
    """

    url: str = field(repr=False)
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    schema: str | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Load a staging table, validate its row count and swap it in for the target table.

        Tasks commit independently, so a task whose executor is lost just after the commit is
        retried and inserts duplicates. The row count check detects this and triggers a full reload
        of the staging table.
        """
        spark = df.sparkSession
        staging_table = table + STAGING_SUFFIX
        # Cache shuffled results so all executors compute them, not just the few running write tasks.
        has_shuffle = "Exchange" in df._jdf.queryExecution().executedPlan().toString()
        with persist_tables(df) if has_shuffle else nullcontext():
            expected_count = df.count()
            for _ in range(MAX_LOAD_ATTEMPTS):
                self._write(staging_table, df)
                (actual_count,) = self._ask(
                    spark, staging_table, "COUNT(*) AS row_total"
                )
                if actual_count == expected_count:
                    self._swap(spark, staging_table, table, df.columns)
                    return self.read(spark, table)
                log.warning(
                    "%s holds %d rows after %d were sent",
                    staging_table,
                    actual_count,
                    expected_count,
                )
        raise LoadError(
            f"{staging_table} holds {actual_count} rows instead of {expected_count} after {MAX_LOAD_ATTEMPTS} loads"
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.read.format("jdbc").options(
            **self._options(), dbtable=self._name(table)
        )
        df = reader.load()
        for column in (
            name
            for preferred in PARTITION_COLUMN_TYPES
            for name, dtype in df.dtypes
            if dtype == preferred
        ):
            quoted_column = self._quoted(column)
            lower_bound, upper_bound = self._ask(
                spark,
                table,
                f"MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest",
            )
            if lower_bound != upper_bound:
                reader.options(lowerBound=str(lower_bound), upperBound=str(upper_bound))
                return reader.load(partitionColumn=column)
        return df

    def _quoted(self, column: str) -> str:
        return f"`{column}`" if self.url.startswith(BACKTICK_URLS) else f'"{column}"'

    def _ask(self, spark: SparkSession, table: str, aggregates: str) -> Row:
        """Push aggregates down to the database so Spark does not fetch all rows over one connection."""
        query = f"SELECT {aggregates} FROM {self._name(table)}"
        return (
            spark.read.format("jdbc")
            .options(**self._options())
            .load(query=query)
            .first()
        )

    def _swap(
        self, spark: SparkSession, staging_table: str, table: str, columns: list[str]
    ) -> None:
        """Swap in the staging table, atomically if the database supports transactional DDL.

        With the ``truncate`` option, only the rows are replaced, preserving indexes and grants.
        """
        staging_name = self._name(staging_table)
        target_name = self._name(table)
        options = self._options()
        jvm_sql = spark._jvm.org.apache.spark.sql
        jvm_jdbc = jvm_sql.execution.datasources.jdbc
        write_options = jvm_jdbc.JdbcOptionsInWrite(
            spark._jvm.PythonUtils.toScalaMap({**options, "dbtable": target_name})
        )
        connection = (
            jvm_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(write_options)
            .apply(-1)
        )
        rename_sql = RENAME_SQL_BY_DIALECT.get(
            self.url.split(":")[1], DEFAULT_RENAME_SQL
        )
        rename_sql = rename_sql.format(old=staging_name, new=target_name, bare=table)
        try:
            if not jvm_jdbc.JdbcUtils.tableExists(connection, write_options):
                statements = [rename_sql]
            elif write_options.isTruncate():
                column_list = ", ".join(map(self._quoted, columns))
                insert_sql = f"INSERT INTO {target_name} ({column_list}) SELECT {column_list} FROM {staging_name}"
                statements = [
                    f"DELETE FROM {target_name}",
                    insert_sql,
                    f"DROP TABLE {staging_name}",
                ]
            else:
                statements = [f"DROP TABLE {target_name}", rename_sql]
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()
        finally:
            connection.close()

    def _write(self, table: str, df: DataFrame) -> None:
        writer = df.write.format("jdbc").options(
            **self._options(), dbtable=self._name(table)
        )
        writer.mode("overwrite").option("truncate", False).save()

    def _name(self, table: str) -> str:
        return f"{self.schema}.{table}" if self.schema else table

    def _options(self) -> dict[str, str]:
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "numPartitions": self.connections,
            "batchsize": JDBC_BATCH_SIZE,
            "fetchsize": JDBC_BATCH_SIZE,
            **self.options,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }


def create_embedded_database(spark: SparkSession, connections: int) -> JdbcDestination:
    """Create an embedded Derby database for testing a load without a server.

    Requires local mode, since executors in other processes cannot connect to it. Each call uses a
    new database because Derby cannot reopen one whose creation was interrupted.
    """
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        location = urlparse(generate_run_path(spark))
        if location.scheme in ("", "file"):
            return JdbcDestination(
                f"jdbc:derby:{location.path};create=true", connections=connections
            )
    raise SettingError(
        f"set {ENV_PREFIX}DATABASE_URL to a database that all executors reach"
    )
