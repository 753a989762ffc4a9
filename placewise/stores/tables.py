"""A crash-safe database of Parquet tables in the Spark catalog.

Each write goes to a new directory, and the catalog is updated only after the write completes. A
failed job therefore leaves the previous contents, or no table at all, and is safe to rerun.
Tables are external: dropping or replacing one never deletes files from an earlier run.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placewise.functions.text import quoted
from placewise.session import run_concurrently, unsorted_writes
from placewise.stores.names import (
    DROPPED,
    EMPTY,
    MISSING,
    SKIPPED,
    STAGING_PREFIX,
    WRITTEN,
    validate_table_name,
    is_valid_table_name,
)
from placewise.workspace import hadoop_path, list_subdirs

# Partition column for tables written by appending batches.
BATCH_COLUMN = "batch"

PartitionSpec = Mapping[str, str | int | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The current database is shared by all threads in a session.
_CURRENT_DATABASE_LOCK = Lock()


def _parse_partition(path: str) -> dict[str, str | None]:
    """Parse a partition path such as ``year=2021`` into a partition spec."""
    pairs = (segment.split("=", 1) for segment in path.split("/"))
    return {
        key: None if value == _NULL_PARTITION else unquote(value)
        for key, value in pairs
    }


def _partition_clause(partition: PartitionSpec) -> tuple[str, dict]:
    """Return a parameterized ``PARTITION`` clause and its bind parameters."""
    assignments = ", ".join(
        f"{quoted(key)} = :value{i}" for i, key in enumerate(partition)
    )
    values = (
        _NULL_PARTITION if value is None else value for value in partition.values()
    )
    return f"PARTITION ({assignments})", {
        f"value{i}": value for i, value in enumerate(values)
    }


class TableStore:
    """Store of tables under one location, from which the default database name is derived."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = hadoop_path(spark, str(location))[1].toString()
        digest = hashlib.sha256(self.location.encode()).hexdigest()[:16]
        self.database = database or f"placewise_{digest}"
        self._own_folders: dict[str, set[str]] = defaultdict(set)
        self._open_database()

    def names(self) -> list[str]:
        """Return the sorted table names, excluding staging tables."""
        return [
            name
            for name in self._catalog_names()
            if not name.startswith(STAGING_PREFIX)
        ]

    def exists(self, name: str) -> bool:
        return is_valid_table_name(name) and self.spark.catalog.tableExists(
            self._qualified(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents. Partition columns come last."""
        return self.spark.table(self._qualified(name))

    def sizes(self) -> dict[str, int]:
        """Return row counts keyed by table name."""
        names = self.names()
        counts = run_concurrently(self.spark, [self.read(name).count for name in names])
        return dict(zip(names, counts, strict=True))

    def sql(self, statement: str, params: Mapping | None = None) -> DataFrame:
        """Run SQL against this store's tables and return the typed result. Raises on invalid SQL."""
        catalog = self.spark.catalog
        with _CURRENT_DATABASE_LOCK:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(self.database)
            try:
                return self.spark.sql(statement, params)
            finally:
                catalog.setCurrentDatabase(previous_database)

    def create(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Create the table if it does not exist. Returns 'written' or 'skipped'."""
        if self.exists(name):
            return SKIPPED
        self.publish(self._stage(name, rows, partition_by), name)
        return WRITTEN

    def publish(self, staging_table: str, name: str) -> None:
        """Commit a fully written staging table by renaming it to ``name``."""
        self._alter(
            staging_table, "RENAME TO IDENTIFIER(:name)", name=self._qualified(name)
        )

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite an unpartitioned table with ``rows``, which may be derived from that table."""
        if self.create(name, rows) == SKIPPED:
            self._alter(
                name, "SET LOCATION :folder", folder=self._write_more(name, rows)
            )

    def recreate(self, name: str, rows: DataFrame) -> None:
        """Replace a table and its schema, dropping the old table only after staging the new one."""
        staging_table = self._stage(name, rows, ())
        self._run("DROP TABLE IF EXISTS IDENTIFIER(:table)", name)
        self.publish(staging_table, name)

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Add or overwrite the partitions present in ``rows``, leaving the others unchanged.

        Partitions are updated sequentially, so the operation is atomic only per partition.
        """
        if self.create(name, rows, partition_by) == WRITTEN:
            return
        output_dir = self._write_more(name, rows, partition_by)
        existing_partitions = self.partitions(name)
        for partition_dir in list_subdirs(
            self.spark, output_dir, depth=len(partition_by)
        ):
            partition = _parse_partition(partition_dir.removeprefix(f"{output_dir}/"))
            clause, params = _partition_clause(partition)
            action = (
                f"{clause} SET" if partition in existing_partitions else f"ADD {clause}"
            )
            self._alter(
                name, f"{action} LOCATION :folder", folder=partition_dir, **params
            )

    def append(self, name: str, rows: DataFrame, batch_id: str) -> str:
        """Idempotently append ``rows`` as partition ``batch_id``. Returns 'written' or 'skipped'."""
        schema = StructType(list(rows.schema)).toNullable().add(BATCH_COLUMN, "string")
        clause, params = _partition_clause({BATCH_COLUMN: batch_id})
        if not self.exists(name):
            self._run(
                f"CREATE TABLE IDENTIFIER(:table) ({schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({BATCH_COLUMN}) LOCATION :folder",
                name,
                folder=f"{self.location}/{name}",
            )
        elif self._run(
            f"SHOW PARTITIONS IDENTIFIER(:table) {clause}", name, **params
        ).first():
            return SKIPPED
        self._require_schema(name, schema)
        output_dir = self._new_folder(name)
        rows.write.parquet(output_dir)
        self._alter(name, f"ADD {clause} LOCATION :folder", folder=output_dir, **params)
        return WRITTEN

    def partitions(self, name: str) -> list[dict[str, str | None]]:
        """Return a table's partition specs, with values as strings."""
        partition_rows = self._run("SHOW PARTITIONS IDENTIFIER(:table)", name).collect()
        return [_parse_partition(row.partition) for row in partition_rows]

    def batches(self, name: str) -> set[str]:
        """Return the batch IDs appended to a table, or an empty set if it does not exist."""
        return (
            {partition[BATCH_COLUMN] for partition in self.partitions(name)}
            if self.exists(name)
            else set()
        )

    def drop_partition(self, name: str, partition: PartitionSpec) -> None:
        """Drop a table partition if it exists."""
        clause, params = _partition_clause(partition)
        self._alter(name, f"DROP IF EXISTS {clause}", **params)

    def drop(self, name: str) -> str:
        """Drop a table. Returns 'dropped', or 'missing' if it does not exist."""
        if not self.exists(name):
            return MISSING
        self._run("DROP TABLE IDENTIFIER(:table)", name)
        self.reclaim(name)
        return DROPPED

    def drop_all(self) -> str:
        """Drop all tables in this store, including staging tables. Returns 'dropped' or 'empty'."""
        statuses = [self.drop(name) for name in self._catalog_names()]
        return DROPPED if statuses else EMPTY

    def unused_folders(self) -> list[str]:
        """List directories orphaned by failed writes, overwrites and drops, for retention cleanup."""
        names = [
            table_dir.rsplit("/", 1)[1]
            for table_dir in list_subdirs(self.spark, self.location)
        ]
        return [
            unused_dir for name in names for unused_dir in self._unused_folders(name)
        ]

    def reclaim(self, name: str) -> None:
        """Delete a table's unused directories, but only those written by this instance."""
        owned_dirs = self._own_folders[name]
        for unused_dir in self._unused_folders(name) if owned_dirs else []:
            if unused_dir.startswith(tuple(owned_dirs)):
                file_system, path = hadoop_path(self.spark, unused_dir)
                file_system.delete(path, True)
                owned_dirs.discard(unused_dir)

    def _open_database(self) -> None:
        database = quoted(self.database)
        if self.spark.catalog.databaseExists(database):
            actual_location = self.spark.catalog.getDatabase(database).locationUri
            if self.location not in (actual_location, unquote(actual_location)):
                raise ValueError(
                    f"database {database} lies at {actual_location}, not at {self.location}"
                )
        elif list_subdirs(self.spark, self.location):
            # With the wrong metastore, every table would appear missing and every directory unused.
            raise ValueError(
                f"{self.location} holds tables that this catalog does not know"
            )
        else:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
                {"database": database, "location": self.location},
            )

    def _unused_folders(self, name: str) -> list[str]:
        files = self.read(name).inputFiles() if self.exists(name) else []
        leaf_dirs = {unquote(file).rsplit("/", 1)[0] for file in files}
        active_dirs = [
            f"{hadoop_path(self.spark, leaf_dir)[1].toString()}/"
            for leaf_dir in leaf_dirs
        ]

        def find_unused_dirs(parent_dir: str) -> Iterator[str]:
            for subdir in list_subdirs(self.spark, parent_dir):
                if not any(
                    active_dir.startswith(f"{subdir}/") for active_dir in active_dirs
                ):
                    yield subdir
                elif f"{subdir}/" not in active_dirs:
                    yield from find_unused_dirs(subdir)

        if not all(
            active_dir.startswith(f"{self.location}/{name}/")
            for active_dir in active_dirs
        ):
            raise ValueError(f"table {name} has files outside {self.location}")
        return list(find_unused_dirs(f"{self.location}/{name}"))

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(validate_table_name(name))}"

    def _run(self, statement: str, table: str, /, **params) -> DataFrame:
        return self.spark.sql(statement, {"table": self._qualified(table), **params})

    def _alter(self, table: str, action: str, /, **params) -> None:
        self._run(f"ALTER TABLE IDENTIFIER(:table) {action}", table, **params)

    def _catalog_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def _new_folder(self, name: str) -> str:
        output_dir = f"{self.location}/{validate_table_name(name)}/{uuid.uuid4().hex}"
        self._own_folders[name].add(output_dir)
        return output_dir

    def _stage(self, name: str, rows: DataFrame, partition_by: Sequence[str]) -> str:
        staging_table = f"{STAGING_PREFIX}{uuid.uuid4().hex}"
        writer = rows.write.format("parquet").option("path", self._new_folder(name))
        with unsorted_writes(rows.sparkSession):
            writer.saveAsTable(
                self._qualified(staging_table), partitionBy=list(partition_by) or None
            )
        return staging_table

    def _write_more(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        self._require_schema(name, rows.schema)
        output_dir = self._new_folder(name)
        with unsorted_writes(rows.sparkSession):
            rows.write.parquet(output_dir, partitionBy=list(partition_by) or None)
        return output_dir

    def _require_schema(self, name: str, schema: StructType) -> None:
        existing_fields = {field.simpleString() for field in self.read(name).schema}
        mismatched_fields = existing_fields ^ {field.simpleString() for field in schema}
        if mismatched_fields:
            raise ValueError(
                f"the rows differ from table {name} in {sorted(mismatched_fields)}"
            )
