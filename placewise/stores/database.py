"""JDBC store for publishing tables to a relational database and reading them in parallel."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from placewise.functions.text import quoted
from placewise.stores.names import (
    DROPPED,
    EMPTY,
    MISSING,
    SKIPPED,
    STAGING_PREFIX,
    WRITTEN,
    validate_table_name,
)
from placewise.workspace import is_single_process, create_scratch_dir

logger = logging.getLogger(__name__)

# Spark config keys with this prefix are used as JDBC options (url, user, password, etc.).
SETTINGS_PREFIX = "spark.placewise.jdbc."

MAX_CONNECTIONS = 8
MAX_WRITE_ATTEMPTS = 3

_CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"

# Derby's defaults suit small transactions and flush the log and pages too often for bulk loads.
_DERBY_BULK_LOAD_PROPERTIES = {
    "derby.storage.logSwitchInterval": 128_000_000,
    "derby.storage.checkpointInterval": 128_000_000,
    "derby.storage.logBufferSize": 4_000_000,
    "derby.storage.pageCacheSize": 4_000,
}


class Database:
    """A relational database accessed with the given JDBC ``options``. Database errors propagate.

    ``max_connections`` limits the number of tasks that access it concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        max_connections: int = MAX_CONNECTIONS,
    ):
        self.spark = spark
        self.options = {"batchsize": "10000", "fetchsize": "10000", **options}
        self.connections = max_connections
        self._catalog = f"placewise_jdbc_{uuid.uuid4().hex}"
        spark.conf.set(f"spark.sql.catalog.{self._catalog}", _CATALOG_CLASS)
        for option, value in self.options.items():
            spark.conf.set(f"spark.sql.catalog.{self._catalog}.{option}", value)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """Return the database configured in the Spark session, or None if there is none."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        max_connections = int(options.pop("numPartitions", MAX_CONNECTIONS))
        return cls(spark, options, max_connections) if options else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded Derby database for testing, visible only to this process."""
        scratch_uri = urlparse(create_scratch_dir(spark))
        if not is_single_process(spark) or scratch_uri.scheme != "file":
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        properties = spark.sparkContext._jvm.System.getProperties()
        log_properties = {"derby.stream.error.file": f"{scratch_uri.path}/derby.log"}
        for key, value in (_DERBY_BULK_LOAD_PROPERTIES | log_properties).items():
            properties.putIfAbsent(key, str(value))
        return cls(
            spark, {"url": f"jdbc:derby:{scratch_uri.path}/database;create=true"}
        )

    def names(self) -> list[str]:
        """Return the sorted user table names, excluding staging tables."""
        tables = self.spark.sql(f"SHOW TABLES IN {self._catalog}").collect()
        names = {row.tableName.lower() for row in tables if not row.isTemporary}
        return sorted(name for name in names if not name.startswith(STAGING_PREFIX))

    def exists(self, name: str) -> bool:
        return self._find(name) is not None

    def create(self, name: str, df: DataFrame) -> str:
        """Create the table if it does not exist. Returns 'written' or 'skipped'.

        JDBC commits per task, so a failed job leaves a partial write, and losing an executor just
        after a commit causes duplicates. Rows are therefore written to a staging table, which is
        renamed if its row count matches. On a mismatch, the write is retried.
        """
        if self.exists(name):
            return SKIPPED
        for _ in range(MAX_WRITE_ATTEMPTS):
            staging_table = f"{self._catalog}.{STAGING_PREFIX}{uuid.uuid4().hex[:16]}"
            observation = Observation()
            try:
                actual_count = self._write(
                    staging_table, df.observe(observation, F.count("*").alias("rows"))
                )
                expected_count = observation.get["rows"]
                if actual_count == expected_count:
                    self.spark.sql(
                        f"ALTER TABLE {staging_table} RENAME TO {quoted(name)}"
                    )
                    return WRITTEN
            finally:
                self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
            logger.warning(
                "%d rows of %s reached the database, not %d",
                actual_count,
                name,
                expected_count,
            )
        raise RuntimeError(
            f"table {name} did not arrive whole in {MAX_WRITE_ATTEMPTS} attempts"
        )

    def read(self, name: str, split_by: str | None = None) -> DataFrame:
        """Read a table with its column types, in parallel if ``split_by`` names a numeric column.

        Each connection queries a range of that column, so indexing or partitioning on it helps.
        """
        unpartitioned_df = self._reader().load(dbtable=validate_table_name(name))
        if split_by is None:
            return unpartitioned_df
        min_value, max_value = (
            self.spark.table(self._find(name))
            .agg(F.min(split_by), F.max(split_by))
            .first()
        )
        if min_value is None:
            return unpartitioned_df
        partition_options = {
            "lowerBound": min_value,
            "upperBound": max_value + 1,
            "numPartitions": self.connections,
        }
        return self._reader().load(
            dbtable=name, partitionColumn=split_by, **partition_options
        )

    def query(self, statement: str) -> DataFrame:
        """Push a SELECT statement down to the database and return the typed result."""
        return self._reader().load(query=statement)

    def drop(self, name: str) -> str:
        """Drop a table. Returns 'dropped', or 'missing' if it does not exist."""
        table = self._find(name)
        if table is None:
            return MISSING
        self.spark.sql(f"DROP TABLE {table}")
        return DROPPED

    def drop_all(self, names: Iterable[str]) -> str:
        """Drop only the named tables. Returns 'dropped', or 'empty' if none of them exist."""
        return DROPPED if DROPPED in [self.drop(name) for name in names] else EMPTY

    def _write(self, table: str, df: DataFrame) -> int:
        df.coalesce(self.connections).writeTo(table).create()
        return self.spark.table(table).count()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options)

    def _find(self, name: str) -> str | None:
        # Some databases fold unquoted identifiers to lowercase, others to uppercase.
        candidates = (
            f"{self._catalog}.{quoted(variant)}"
            for variant in (validate_table_name(name), name.upper())
        )
        return next(filter(self.spark.catalog.tableExists, candidates), None)
