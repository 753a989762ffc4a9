"""Landing store that retains the first content delivered for each file name.

Contents are stored as table rows rather than individual files, because external file names are
unsafe as paths and millions of small files would overload the file system.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.operators.lookup import LookupTable
from placewise.operators.pruning import filter_by_ids
from placewise.operators.versions import earliest_per_key
from placewise.stores.tables import BATCH_COLUMN, TableStore

_TABLE = "files"
_ARRIVAL_ORDER = ["landed_at", "file_id"]


class LandingStore:
    """Store of delivered files. Each :meth:`receive` call forms a separately loadable batch."""

    def __init__(self, spark: SparkSession, location: str):
        self.tables = TableStore(spark, location)

    def batches(self) -> set[str]:
        """Return the IDs of the stored batches."""
        return self.tables.batches(_TABLE)

    def files(self, batch_id: str | None = None) -> DataFrame:
        """Return one row per stored ``file_name``, with ``stored_bytes``, optionally for one batch."""
        stored_df = self.tables.read(_TABLE)
        return (
            stored_df.filter(F.col(BATCH_COLUMN) == batch_id) if batch_id else stored_df
        ).drop(BATCH_COLUMN)

    def receive(self, deliveries_df: DataFrame) -> DataFrame:
        """Store files with new names and return the ``action`` taken for each delivery.

        The action is 'stored', 'skipped' (name already exists) or 'failed' (null content).
        New files are identified by name alone, so only their content is read.
        """
        batch_id = uuid.uuid4().hex
        is_initial_load = not self.tables.exists(_TABLE)
        new_df = deliveries_df
        if not is_initial_load:
            new_metadata_df = deliveries_df.drop("content").join(
                self.files(), "file_name", "left_anti"
            )
            new_df = filter_by_ids(deliveries_df, new_metadata_df, "file_id")
        valid_df = new_df.filter(F.col("content").isNotNull())
        if is_initial_load or not valid_df.isEmpty():
            deduplicated_df = earliest_per_key(valid_df, ["file_name"], _ARRIVAL_ORDER)
            size_bytes = F.octet_length("content").cast("bigint")
            self.tables.append(
                _TABLE, deduplicated_df.withColumn("stored_bytes", size_bytes), batch_id
            )
        return self._report(deliveries_df, batch_id)

    def _report(self, deliveries_df: DataFrame, batch_id: str) -> DataFrame:
        arrival_key = F.struct(*_ARRIVAL_ORDER)
        stored_df = self.tables.read(_TABLE).select(
            "file_name",
            "stored_bytes",
            arrival_key.alias("holder"),
            (F.col(BATCH_COLUMN) != batch_id).alias("was_there"),
        )
        action = (
            F.when(F.col("was_there") | (arrival_key > F.col("holder")), "skipped")
            .when(arrival_key == F.col("holder"), "stored")
            .otherwise("failed")
        )
        metadata_df = deliveries_df.select("file_name", *_ARRIVAL_ORDER)
        report_df = (
            LookupTable(stored_df, ["file_name"])
            .attach(metadata_df)
            .withColumn("action", action)
        )
        stored_bytes = F.when(F.col("action") == "stored", F.col("stored_bytes"))
        return report_df.select(
            "file_id", "file_name", "action", stored_bytes.alias("stored_bytes")
        )
