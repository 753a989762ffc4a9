"""Idempotent streaming sinks that write to stored tables and tolerate micro-batch replays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from placewise.ingest.updates import year_partition_filter, count_rows_by_year
from placewise.operators.lookup import join_on
from placewise.sources.feeds import stream_feed
from placewise.stores import Stores
from placewise.stores.names import WRITTEN
from placewise.stores.tables import TableStore
from placewise.workspace import staged, list_subdirs


def batch_name(batch_id: int) -> str:
    """Return the name that identifies a micro-batch when it is appended to a table."""
    return f"stream_{batch_id:010d}"


@dataclass(frozen=True)
class StreamTarget:
    """Output stores and checkpoint directory for streaming queries.

    With a trigger ``interval`` such as '5 minutes', queries run until stopped. Without one, they
    process the available data and terminate. ``files_per_batch`` splits a large backlog into
    multiple micro-batches.
    """

    stores: Stores
    progress_dir: str
    interval: str | None = None
    files_per_batch: int | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamTarget:
        """Create a target with its stores and checkpoints under ``location``."""
        return cls(
            Stores.at(spark, location),
            f"{location}/progress",
            interval,
            files_per_batch,
        )

    def arriving(self, data_dir: str, feed: str) -> DataFrame:
        """Read a raw feed as a stream, using this target's ``files_per_batch`` limit."""
        return stream_feed(
            self.stores.tables.spark, data_dir, feed, self.files_per_batch
        )

    def each_batch(
        self,
        table: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        store: TableStore | None = None,
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query for ``table``. ``write_batch`` must be idempotent.

        A table without its checkpoint, or a checkpoint without its table, is an error because
        rows would be duplicated or lost.
        """
        store, checkpoint_dir = (
            store or self.stores.tables,
            f"{self.progress_dir}/{table}",
        )
        if store.exists(table) and not list_subdirs(store.spark, checkpoint_dir):
            raise RuntimeError(
                f"table {table} has no progress in {checkpoint_dir}; drop it first"
            )

        def validate_and_write(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > 0 and not store.exists(table):
                raise RuntimeError(
                    f"table {table} is gone; rebuild it with a new progress folder"
                )
            write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(validate_and_write)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_dir)
        )

    def append(
        self,
        table: str,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        store: TableStore | None = None,
    ) -> StreamingQuery:
        """Apply ``transform`` to each micro-batch and append the result to a table exactly once."""
        store = store or self.stores.tables

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            store.append(table, transform(batch_df), batch_name(batch_id))

        return self.each_batch(table, stream_df, append_batch, store=store)

    def keep_current(
        self, table: str, agg_df: DataFrame, keys: Sequence[str]
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into a table, rewriting only the affected year partitions.

        The aggregate must have a ``year`` column that is determined by ``keys``.
        """
        tables = self.stores.tables

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if tables.create(table, batch_df, ["year"]) == WRITTEN:
                return
            # Cleanup of data replaced by the previous batch is deferred so its readers can finish.
            tables.reclaim(table)
            with staged(tables.spark, batch_df) as updates_df:
                existing_df = tables.read(table).filter(
                    year_partition_filter(count_rows_by_year(updates_df))
                )
                unchanged_df = join_on(
                    existing_df, updates_df.select(*keys), keys, "left_anti"
                )
                tables.replace_partitions(
                    table, unchanged_df.unionByName(updates_df), ["year"]
                )

        return self.each_batch(table, agg_df, upsert_batch, output_mode="update")


def start_all(*start_fns: Callable[[], StreamingQuery]) -> list[StreamingQuery]:
    """Start a group of streaming queries. If one fails to start, stop those already started."""
    queries = []
    with ExitStack() as cleanup:
        for start_fn in start_fns:
            queries.append(start_fn())
            cleanup.callback(queries[-1].stop)
        cleanup.pop_all()
    return queries


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
