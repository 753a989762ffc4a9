"""Loaders for the four sources. Existing tables are skipped, so a load can always be resumed."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.operators.lookup import LookupTable
from placewise.session import run_concurrently, create_small_dataframe
from placewise.sources import disability, education, health, income
from placewise.sources.csv_files import read_csv, read_header
from placewise.sources.education import EDUCATION_COLLECTION, EDUCATION_TABLE
from placewise.sources.inbox import read_api_responses
from placewise.sources.study import FeedStudy
from placewise.stores import INVENTORY_SCHEMA, Stores
from placewise.stores.documents import is_json_object
from placewise.stores.names import SKIPPED, WRITTEN
from placewise.stores.tables import BATCH_COLUMN, TableStore

logger = logging.getLogger(__name__)

REJECTS_TABLE = "education_rejects"
UNREADABLE_DOCUMENTS_TABLE = "unreadable_documents"

# Ledger, stored alongside the documents, that maps each education API response to its batch.
REPLY_BATCHES_TABLE = "reply_batches"

HEALTH_LAYOUTS = ("wide", "long")

Source = Callable[[], DataFrame]


class LoadResult(NamedTuple):
    """The action taken for a table ('written' or 'skipped') and its row count after the load."""

    table_name: str
    action: str
    row_count: int


LOAD_RESULT_SCHEMA = "table_name string, action string, row_count bigint"


@dataclass(frozen=True)
class SourceLocations:
    """Paths to the three CSV sources and the saved education API responses.

    ``local_health`` is an optional fourth CSV source with local-area data in long format.
    ``health_layout`` controls how the health data is stored; see :func:`write_health_tables`.
    """

    disability: str
    income: str
    health: str
    education: str
    local_health: str | None = None
    health_layout: str = "wide"


def _report_load_result(tables: TableStore, name: str, action: str) -> LoadResult:
    result = LoadResult(name, action, tables.read(name).count())
    logger.info("table %s %s: %d rows", *result)
    return result


def store_table(
    tables: TableStore, name: str, source: Source, partition_by: Sequence[str] = ()
) -> LoadResult:
    """Write a table unless it already exists, in which case ``source`` is never called."""
    action = (
        SKIPPED if tables.exists(name) else tables.create(name, source(), partition_by)
    )
    return _report_load_result(tables, name, action)


def write_lookup_tables(tables: TableStore, facts_df: DataFrame) -> list[LoadResult]:
    """Write the category, indicator and stratification lookup tables derived from ``facts_df``."""
    write_tasks = [
        partial(
            store_table, tables, name, partial(disability.lookup_table, facts_df, name)
        )
        for name in disability.LOOKUP_COLUMNS
    ]
    return run_concurrently(tables.spark, write_tasks)


def write_fact_tables(tables: TableStore, source: Source) -> list[LoadResult]:
    """Write the fact table, partitioned by year, and its lookup tables.

    The lookups are derived from the stored fact table, so the source is read only once.
    """
    fact_result = store_table(tables, disability.FACT_TABLE, source, ["year"])
    return [
        fact_result,
        *write_lookup_tables(tables, tables.read(disability.FACT_TABLE)),
    ]


def write_health_tables(
    tables: TableStore,
    read_wide: Source,
    read_local: Source | None = None,
    layout: str = "wide",
) -> list[LoadResult]:
    """Write state-level health data, plus local-area data if ``read_local`` is given.

    The 'wide' layout has one column per state and a separate table for local areas.
    The 'long' layout stores all places in one table, replacing any existing wide table.
    """
    if layout not in HEALTH_LAYOUTS:
        raise ValueError(
            f"the health layout is one of {HEALTH_LAYOUTS}, not {layout!r}"
        )
    name = health.HEALTH_TABLE
    local_name = health.LOCAL_HEALTH_TABLE
    if layout == "wide":
        results = [store_table(tables, name, lambda: health.typed_wide(read_wide()))]
        if read_local:
            results.append(
                store_table(tables, local_name, lambda: health.long_cells(read_local()))
            )
        return results

    if read_local is None and tables.exists(local_name):
        read_local = partial(tables.read, local_name)

    def build_long_table() -> DataFrame:
        return (
            health.union_health_cells(read_wide(), read_local())
            if read_local
            else health.unpivot_wide_table(read_wide())
        )

    if tables.exists(name) and not health.is_long_format(tables.read(name)):
        tables.recreate(name, build_long_table())
        return [_report_load_result(tables, name, WRITTEN)]
    return [store_table(tables, name, build_long_table)]


def load_disability(tables: TableStore, csv_path: str) -> list[LoadResult]:
    """Load the disability CSV files into the fact table and its three lookup tables."""
    return write_fact_tables(
        tables, lambda: disability.typed_facts(read_csv(tables.spark, csv_path))
    )


def load_income(tables: TableStore, csv_path: str) -> list[LoadResult]:
    """Load the income CSV files with normalized column names."""
    read_source = partial(read_csv, tables.spark, csv_path)
    return [
        store_table(
            tables, income.INCOME_TABLE, lambda: income.typed_income(read_source())
        )
    ]


def load_health(
    tables: TableStore,
    csv_path: str,
    local_csv_path: str | None = None,
    layout: str = "wide",
) -> list[LoadResult]:
    """Load the health CSV files using :func:`write_health_tables`."""
    read_local = (
        partial(read_csv, tables.spark, local_csv_path) if local_csv_path else None
    )
    return write_health_tables(
        tables, partial(read_csv, tables.spark, csv_path), read_local, layout
    )


def _append_batch(stores: Stores, payloads_df: DataFrame, batch_id: str) -> None:
    doc_id = F.concat_ws("-", "fetch_id", "item_no").alias("_id")
    documents_df = education.extract_accepted_records(payloads_df).select(
        doc_id, *education.FIGURE_COLUMNS
    )

    def quarantine_rejects() -> None:
        rejected_df = education.rejected_items(payloads_df)
        if stores.quarantine.append(REJECTS_TABLE, rejected_df, batch_id) == WRITTEN:
            quarantined_df = stores.quarantine.read(REJECTS_TABLE).filter(
                F.col(BATCH_COLUMN) == batch_id
            )
            for reason, count in sorted(
                quarantined_df.groupBy("reason").count().collect()
            ):
                logger.warning("education: %d set aside as %s", count, reason)

    append_documents = partial(
        stores.documents.append, EDUCATION_COLLECTION, documents_df, batch_id
    )
    run_concurrently(payloads_df.sparkSession, [append_documents, quarantine_rejects])


def append_replies(stores: Stores, payloads_df: DataFrame) -> None:
    """Append accepted records as documents; quarantine and log the rejected ones.

    Each response is assigned to a batch in the ledger before its data is written, and each batch
    is appended exactly once. An interrupted load can thus resume even if new responses arrived.
    """
    ledger = stores.documents.tables
    new_df = payloads_df
    if ledger.exists(REPLY_BATCHES_TABLE):
        ledger_df = ledger.read(REPLY_BATCHES_TABLE)
        appended_batches = stores.documents.batches(EDUCATION_COLLECTION)
        completed_batches = appended_batches & stores.quarantine.batches(REJECTS_TABLE)
        for batch_id in sorted(ledger.batches(REPLY_BATCHES_TABLE) - completed_batches):
            batch_fetch_ids = LookupTable(
                ledger_df.filter(F.col(BATCH_COLUMN) == batch_id), ["fetch_id"]
            )
            _append_batch(
                stores, batch_fetch_ids.attach(payloads_df, "left_semi"), batch_id
            )
        new_df = LookupTable(ledger_df.drop(BATCH_COLUMN), ["fetch_id"]).attach(
            payloads_df, "left_anti"
        )
        if new_df.isEmpty():
            return
    batch_id = uuid.uuid4().hex
    ledger.append(REPLY_BATCHES_TABLE, new_df.select("fetch_id"), batch_id)
    _append_batch(stores, new_df, batch_id)


def load_education(stores: Stores, payloads_df: DataFrame) -> list[LoadResult]:
    """Load API responses into documents, then a table. Skip both if no record is accepted."""
    append_replies(stores, payloads_df)
    if not stores.documents.exists(EDUCATION_COLLECTION):
        logger.warning("education: no figure was accepted, so nothing is stored")
        return []
    records_df = education.parse_documents(stores.documents.read(EDUCATION_COLLECTION))
    return [
        store_table(stores.tables, EDUCATION_TABLE, lambda: records_df.drop("doc_id"))
    ]


def copy_documents(stores: Stores, documents_df: DataFrame) -> LoadResult:
    """Copy education documents (``doc_id``, ``doc``) into a table; quarantine malformed ones."""
    stores.quarantine.create(
        UNREADABLE_DOCUMENTS_TABLE, documents_df.filter(~is_json_object("doc"))
    )
    return store_table(
        stores.tables, EDUCATION_TABLE, lambda: education.parse_documents(documents_df)
    )


def load_missing_tables(
    stores: Stores, sources: SourceLocations, sequential: bool = False
) -> list[LoadResult]:
    """Write any missing tables, which also resumes an interrupted load.

    Sources load concurrently unless ``sequential`` is set. If one fails, its error is raised.
    """
    tables = stores.tables
    load_tasks = [
        lambda: load_disability(tables, sources.disability),
        lambda: load_income(tables, sources.income),
        lambda: load_health(
            tables, sources.health, sources.local_health, sources.health_layout
        ),
        lambda: load_education(
            stores, read_api_responses(tables.spark, sources.education)
        ),
    ]
    task_results = (
        [task() for task in load_tasks]
        if sequential
        else run_concurrently(tables.spark, load_tasks)
    )
    return [result for results in task_results for result in results]


def load_feeds(stores: Stores, feeds: FeedStudy) -> None:
    """Write any missing tables for the four sources, reading from raw feeds instead of files."""
    write_table = partial(store_table, stores.tables)
    load_tasks = [
        lambda: write_table(disability.FACT_TABLE, feeds.facts, ["year"]),
        lambda: write_table(income.INCOME_TABLE, feeds.income),
        lambda: write_table(
            health.HEALTH_TABLE, lambda: health.typed_wide(feeds.feed("health_wide"))
        ),
        lambda: load_education(stores, feeds.feed("education_payloads")),
    ]
    run_concurrently(feeds.spark, load_tasks)


def validate_sources(spark: SparkSession, sources: SourceLocations) -> None:
    """Raise if any source is missing or lacks a required column."""

    def validate_header(
        path: str, apply_schema: Callable[[DataFrame], DataFrame]
    ) -> None:
        header = read_header(spark, path)
        apply_schema(spark.range(0).select(*[F.lit("")] * len(header)).toDF(*header))

    csv_sources = [
        (sources.disability, disability.typed_facts),
        (sources.income, income.typed_income),
        (sources.health, health.typed_wide),
        (sources.local_health, health.long_cells),
    ]
    checks = [
        partial(validate_header, path, apply_schema)
        for path, apply_schema in csv_sources
        if path is not None
    ]
    checks.append(
        lambda: education.extract_accepted_records(
            read_api_responses(spark, sources.education)
        )
    )
    run_concurrently(spark, checks)


def refresh(stores: Stores, sources: SourceLocations) -> DataFrame:
    """Clear the stores, reload all sources, and return the size of each table and collection.

    The stores are left unchanged if a source is missing or lacks a required column.
    """
    validate_sources(stores.tables.spark, sources)
    stores.clear()
    sizes = [
        ("tables", name, row_count)
        for name, _, row_count in load_missing_tables(stores, sources)
    ]
    sizes += [("documents", *size) for size in stores.documents.sizes().collect()]
    return create_small_dataframe(stores.tables.spark, sizes, INVENTORY_SCHEMA)
