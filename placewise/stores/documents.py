"""Named collections of schemaless JSON documents, stored in a single partitioned table."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.functions.json_text import parse_json_strict
from placewise.session import create_small_dataframe
from placewise.stores.names import DROPPED, EMPTY, MISSING
from placewise.stores.tables import BATCH_COLUMN, PartitionSpec, TableStore

_TABLE = "documents"

# Partition by digest, since collection names come from data and may be long or unsafe in a path.
_DIGEST_COLUMN = "collection_digest"
_SCHEMA = f"collection_name string, doc_id bigint, doc string, {_DIGEST_COLUMN} string, {BATCH_COLUMN} string"


def is_json_object(column: Column | str) -> Column:
    """Return a boolean column indicating whether ``column`` holds a valid JSON object."""
    return parse_json_strict(column, "struct<_id: string>").isNotNull()


def _digest(collection: str) -> str:
    return hashlib.sha256(collection.encode()).hexdigest()


class DocumentStore:
    """Store of JSON documents, with ``doc_id`` reflecting insertion order.

    A collection exists only while it contains documents.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.tables = TableStore(spark, location)

    def collections(self) -> list[str]:
        """Return the sorted collection names."""
        return sorted(row.collection_name for row in self.sizes().collect())

    def exists(self, collection: str) -> bool:
        return bool(self._partitions_of(collection))

    def batches(self, collection: str) -> set[str]:
        """Return the IDs of the batches loaded into a collection."""
        return {
            partition[BATCH_COLUMN] for partition in self._partitions_of(collection)
        }

    def read_all(self) -> DataFrame:
        """Return ``collection_name``, ``doc_id`` and ``doc`` for every document in the store."""
        return self._rows().drop(_DIGEST_COLUMN, BATCH_COLUMN)

    def sizes(self) -> DataFrame:
        """Return the ``doc_count`` for each ``collection_name``."""
        return (
            self.read_all()
            .groupBy("collection_name")
            .agg(F.count("*").alias("doc_count"))
        )

    def read(self, collection: str) -> DataFrame:
        """Return a collection's documents, or an empty DataFrame if it does not exist."""
        return (
            self._rows()
            .filter(F.col(_DIGEST_COLUMN) == _digest(collection))
            .select("doc_id", "doc")
        )

    def first(self, collection: str) -> DataFrame:
        """Return the first document inserted into a collection."""
        return self.read(collection).orderBy("doc_id").limit(1)

    def overview(self) -> DataFrame:
        """Return :meth:`sizes` with ``doc_id`` and ``doc`` of each collection's first document."""
        by_collection = self.read_all().groupBy("collection_name")
        first_doc = F.min(F.struct("doc_id", "doc")).alias("first")
        return by_collection.agg(F.count("*").alias("doc_count"), first_doc).select(
            "collection_name", "doc_count", "first.*"
        )

    def restore(self, export_df: DataFrame) -> None:
        """Restore an empty store from a :meth:`read_all` export, skipping invalid documents."""
        if self._partitions():
            raise ValueError(
                "only an empty document store can be restored from an export"
            )
        self._write(export_df.filter(is_json_object("doc")), "restored")

    def append(self, collection: str, records_df: DataFrame, batch_id: str) -> None:
        """Append one document per record, with the record's columns as its fields.

        Existing documents are never modified. Appending an empty batch or a batch ID already in
        the collection is a no-op, so loads are idempotent.
        """
        existing_batches = self.batches(collection)
        if batch_id in existing_batches:
            return
        max_doc_id = (
            self.read(collection).agg(F.max("doc_id")).first()[0]
            if existing_batches
            else 0
        )
        documents_df = records_df.select(
            F.lit(collection).alias("collection_name"),
            (F.monotonically_increasing_id() + (max_doc_id + 1)).alias("doc_id"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("doc"),
        )
        self._write(documents_df, batch_id)

    def drop(self, collection: str) -> str:
        """Drop a collection. Returns 'dropped', or 'missing' if it does not exist."""
        partitions = self._partitions_of(collection)
        for partition in partitions:
            self.tables.drop_partition(_TABLE, partition)
        return DROPPED if partitions else MISSING

    def drop_all(self) -> str:
        """Drop all collections. Returns 'dropped' or 'empty'."""
        status = DROPPED if self._partitions() else EMPTY
        self.tables.drop_all()
        return status

    def _partitions(self) -> list[PartitionSpec]:
        return self.tables.partitions(_TABLE) if self.tables.exists(_TABLE) else []

    def _partitions_of(self, collection: str) -> list[PartitionSpec]:
        digest = _digest(collection)
        return [
            partition
            for partition in self._partitions()
            if partition[_DIGEST_COLUMN] == digest
        ]

    def _rows(self) -> DataFrame:
        if self.tables.exists(_TABLE):
            return self.tables.read(_TABLE)
        return create_small_dataframe(self.spark, [], _SCHEMA)

    def _write(self, documents_df: DataFrame, batch_id: str) -> None:
        partition_cols = {
            _DIGEST_COLUMN: F.sha2("collection_name", 256),
            BATCH_COLUMN: F.lit(batch_id),
        }
        output_df = documents_df.select("collection_name", "doc_id", "doc").withColumns(
            partition_cols
        )
        self.tables.replace_partitions(_TABLE, output_df, list(partition_cols))
