"""Storage layer for loaded data: catalog tables, document collections, landed files and databases."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.session import create_small_dataframe
from placewise.stores.documents import DocumentStore
from placewise.stores.tables import TableStore

INVENTORY_SCHEMA = "store string, name string, row_count bigint"


@dataclass(frozen=True)
class Stores:
    """Target stores for a load job: tables, documents, and a quarantine for rejected input."""

    tables: TableStore
    documents: DocumentStore
    quarantine: TableStore

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Stores:
        """Open the stores under ``location``, creating them if they do not exist."""
        return cls(
            TableStore(spark, f"{location}/tables"),
            DocumentStore(spark, f"{location}/documents"),
            TableStore(spark, f"{location}/quarantine"),
        )

    def inventory(self) -> DataFrame:
        """Return the ``store``, ``name`` and ``row_count`` of every table and collection."""
        row_counts = [("tables", *entry) for entry in self.tables.sizes().items()]
        row_counts += [
            ("quarantine", *entry) for entry in self.quarantine.sizes().items()
        ]
        table_counts_df = create_small_dataframe(
            self.tables.spark, row_counts, INVENTORY_SCHEMA
        )
        return table_counts_df.union(
            self.documents.sizes().select(F.lit("documents"), "*")
        )

    def unused_folders(self) -> list[str]:
        """List directories that no table references, including any staged by a running load."""
        stores = (self.tables, self.documents.tables, self.quarantine)
        return [folder for store in stores for folder in store.unused_folders()]

    def clear(self) -> None:
        """Drop all tables and collections in these stores, leaving other data untouched."""
        self.tables.drop_all()
        self.documents.drop_all()
        self.quarantine.drop_all()
