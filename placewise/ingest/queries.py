"""Ingestion and store maintenance jobs, exposed as queries over a directory of raw feeds.

By default, each query writes to new stores in a scratch directory and reads its result from them.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.ingest import loads, updates
from placewise.ingest.deliveries import audit_files, land_and_load
from placewise.ingest.published_mart import PublishedMart
from placewise.plans import health, quality
from placewise.plans.mart import MartSources, build_compact_mart, build_published_mart
from placewise.plans.prevalence import YEAR, prevalence_by
from placewise.session import create_small_dataframe
from placewise.sources import deliveries, education
from placewise.sources.disability import FACT_COLUMNS, FACT_TABLE
from placewise.sources.education import EDUCATION_COLLECTION, EDUCATION_TABLE
from placewise.sources.feeds import read_feed
from placewise.sources.health import HEALTH_TABLE, LOCAL_HEALTH_TABLE, long_cells
from placewise.sources.income import INCOME_TABLE
from placewise.sources.study import FeedPeriod, FeedStudy, StoredStudy
from placewise.stores import Stores
from placewise.stores.database import Database
from placewise.stores.documents import DocumentStore
from placewise.stores.exports import CsvExport
from placewise.stores.landing import LandingStore
from placewise.stores.tables import TableStore
from placewise.workspace import new_persistent_path, materialize, create_scratch_dir

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 100

# Pre-aggregate the facts by indicator and year to avoid skew in the join on category.
CATEGORY_SUMMARY = """
    WITH indicator_years AS (
        SELECT category, indicator, year, count(*) AS fact_rows,
               min(data_value) AS min_value, max(data_value) AS max_value
        FROM disability_stats
        GROUP BY category, indicator, year
    ), summaries AS (
        SELECT category, sum(fact_rows) AS fact_rows,
               count(DISTINCT indicator) AS indicator_count, count(DISTINCT year) AS year_count,
               min(min_value) AS min_value, max(max_value) AS max_value
        FROM indicator_years
        GROUP BY category
    )
    SELECT category_name, fact_rows, indicator_count, year_count, min_value, max_value
    FROM categories JOIN summaries ON category_name <=> category
"""


def _create_temp_table_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, create_scratch_dir(spark))


def _create_temp_stores(spark: SparkSession) -> Stores:
    return Stores.at(spark, create_scratch_dir(spark))


def _write_and_read_back(name: str, rows: DataFrame) -> DataFrame:
    tables = _create_temp_table_store(rows.sparkSession)
    tables.create(name, rows)
    return tables.read(name)


def _read_education_export(spark: SparkSession, data_dir: str) -> DataFrame:
    export = read_feed(spark, data_dir, "education_docs")
    return export.filter(F.col("collection_name") == EDUCATION_COLLECTION)


def _read_education_table(stores: Stores) -> DataFrame:
    """Return the education table, or an empty DataFrame with its schema if nothing was accepted."""
    if stores.tables.exists(EDUCATION_TABLE):
        return stores.tables.read(EDUCATION_TABLE)
    return education.parse_documents(stores.documents.read(EDUCATION_COLLECTION)).drop(
        "doc_id"
    )


def ingest_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the education table from API responses, staging them in a document collection."""
    stores = _create_temp_stores(spark)
    loads.load_education(stores, read_feed(spark, data_dir, "education_payloads"))
    return _read_education_table(stores)


def education_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected education records with reasons. The quarantine also keeps the raw text."""
    rejects = education.rejected_items(read_feed(spark, data_dir, "education_payloads"))
    return _write_and_read_back(loads.REJECTS_TABLE, rejects).drop("raw_text")


def copy_documents_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the exported education collection into a typed table."""
    stores = _create_temp_stores(spark)
    loads.copy_documents(stores, _read_education_export(spark, data_dir))
    return stores.tables.read(EDUCATION_TABLE)


def fetch_missing_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Add files with new names to the landing store and return the action for each delivery."""
    landing = LandingStore(spark, landing_dir or create_scratch_dir(spark))
    return landing.receive(read_feed(spark, data_dir, "landed_files"))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each delivered CSV file and quarantine malformed lines."""
    return audit_files(
        read_feed(spark, data_dir, "landed_files"), _create_temp_table_store(spark)
    )


def csv_disability_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered disability files into one fact table."""
    files = read_feed(spark, data_dir, "landed_files")
    return _write_and_read_back(FACT_TABLE, deliveries.delivered_facts(files))


def csv_income_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered income files into one income table."""
    files = read_feed(spark, data_dir, "landed_files")
    return _write_and_read_back(INCOME_TABLE, deliveries.delivered_income(files))


def csv_health_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all delivered wide-format health files into one long-format table."""
    files = read_feed(spark, data_dir, "landed_files")
    return _write_and_read_back(HEALTH_TABLE, deliveries.delivered_health_cells(files))


def load_new_deliveries(
    spark: SparkSession,
    data_dir: str,
    loaded_until: datetime = datetime(2024, 10, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Load the files landed before ``loaded_until``, then all files, and return table row counts.

    The second load is incremental: it lands and reads only files with new names.
    """
    files = read_feed(spark, data_dir, "landed_files")
    store_dir = create_scratch_dir(spark)
    land_and_load(files.filter(F.col("landed_at") < loaded_until), store_dir)
    return land_and_load(files, store_dir)


def database_round_trip(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the facts to a relational database and read them back. The second write is a no-op."""
    database = database or Database.from_settings(spark) or Database.embedded(spark)
    facts = FeedStudy(spark, data_dir).facts()
    for attempt in ("first", "second"):
        logger.info(
            "%s write of %s: %s",
            attempt,
            FACT_TABLE,
            database.create(FACT_TABLE, facts),
        )
    return database.read(FACT_TABLE, split_by="year")


def dimension_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three lookup tables and return their union."""
    tables = _create_temp_table_store(spark)
    facts = FeedStudy(spark, data_dir).facts()
    lookup_dfs = []
    for result in loads.write_lookup_tables(tables, facts):
        lookup_df = tables.read(result.table_name)
        renamed_df = lookup_df.withColumnRenamed(lookup_df.columns[0], "name")
        lookup_dfs.append(
            renamed_df.select(F.lit(result.table_name).alias("table_name"), "*")
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), lookup_dfs
    )


def preview_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full fact table and read back up to ``PREVIEW_ROWS`` arbitrary rows."""
    return _write_and_read_back(FACT_TABLE, FeedStudy(spark, data_dir).facts()).limit(
        PREVIEW_ROWS
    )


def sql_over_stored_tables(
    spark: SparkSession, data_dir: str, statement: str = CATEGORY_SUMMARY
) -> DataFrame:
    """Run a SQL statement on the fact and lookup tables. Defaults to a summary per category."""
    tables = _create_temp_table_store(spark)
    loads.write_fact_tables(tables, FeedStudy(spark, data_dir).facts)
    return tables.sql(statement)


def stored_analysis_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds into typed tables and build the analysis mart from those tables."""
    stores = _create_temp_stores(spark)
    feeds = FeedStudy(spark, data_dir)
    loads.load_feeds(stores, feeds)
    stores.tables.create(EDUCATION_TABLE, _read_education_table(stores))
    stores.tables.create(LOCAL_HEALTH_TABLE, long_cells(feeds.feed("health_local")))
    return build_published_mart(
        build_compact_mart(MartSources.of(StoredStudy(stores.tables)))
    )


def table_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schemas, row counts and null counts of the four source tables; log samples."""
    stores = _create_temp_stores(spark)
    loads.load_feeds(stores, FeedStudy(spark, data_dir))
    tables = {
        name: stores.tables.read(name)
        for name in (FACT_TABLE, INCOME_TABLE, HEALTH_TABLE)
    }
    tables[EDUCATION_TABLE] = _read_education_table(stores)
    for table_name, sample in quality.sample_tables(tables).collect():
        logger.info("sample of %s: %s", table_name, sample)
    return quality.profile_tables(tables)


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and drop tables, returning each step's outcome, remaining tables and row count."""
    tables = _create_temp_table_store(spark)
    study = FeedStudy(spark, data_dir)
    steps: list[Callable[[], str]] = [
        lambda: loads.write_fact_tables(tables, study.facts)[0].action,
        lambda: tables.create("categories", tables.read("indicators")),
        lambda: tables.drop("indicators"),
        lambda: tables.drop("indicators"),
        tables.drop_all,
        tables.drop_all,
    ]
    history = []
    for step_no, step in enumerate(steps, start=1):
        outcome, row_counts = step(), tables.sizes()
        history.append(
            (step_no, outcome, ",".join(row_counts), sum(row_counts.values()))
        )
    schema = "step_no int, outcome string, tables_left string, rows_left bigint"
    return create_small_dataframe(spark, history, schema)


def append_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported collection's document count before and after appending API records."""
    stores = _create_temp_stores(spark)
    documents = stores.documents
    payloads = read_feed(spark, data_dir, "education_payloads")
    documents.restore(read_feed(spark, data_dir, "education_docs"))
    counts_before = materialize(documents.sizes()).withColumnRenamed(
        "doc_count", "docs_before"
    )
    loads.append_replies(stores, payloads)
    documents.append(
        "education_pending",
        education.extract_accepted_records(payloads).limit(0),
        "empty",
    )
    counts_after = documents.sizes().withColumnRenamed("doc_count", "docs_after")
    return counts_before.join(counts_after, "collection_name", "right").fillna(
        {"docs_before": 0}
    )


def collection_lifecycle(
    spark: SparkSession, data_dir: str, dropped: str = "education_staging"
) -> DataFrame:
    """Summarize the exported collections after loading them, dropping one, and dropping all."""
    documents = DocumentStore(spark, create_scratch_dir(spark))

    def snapshot_collections(stage: str) -> DataFrame:
        overview = education.parse_documents(
            documents.overview(), ["collection_name", "doc_count"]
        )
        snapshot = overview.select(
            F.lit(stage).alias("stage"),
            "collection_name",
            "doc_count",
            F.col("doc_id").alias("first_doc_id"),
            F.col("_id").alias("first_id"),
        )
        return materialize(snapshot)

    documents.restore(read_feed(spark, data_dir, "education_docs"))
    after_load = snapshot_collections("loaded")
    for attempt in ("first", "second"):
        logger.info("%s drop of %s: %s", attempt, dropped, documents.drop(dropped))
    after_drop = snapshot_collections("after_drop")
    documents.drop_all()
    return after_load.union(after_drop).union(snapshot_collections("after_clear"))


def reload_year(
    spark: SparkSession,
    data_dir: str,
    year: int = 2021,
    loaded_until: datetime = datetime(2023, 7, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Load facts as of ``loaded_until``, reload a year, and return yearly counts and prevalence."""
    tables = _create_temp_table_store(spark)
    facts = FeedStudy(spark, data_dir).facts("published_at")
    initial_facts = facts.filter(F.col("published_at") < loaded_until)
    tables.create(FACT_TABLE, initial_facts.select(*FACT_COLUMNS), YEAR)
    updates.overwrite_year_partition(tables, facts.select(*FACT_COLUMNS), year)
    return prevalence_by(tables.read(FACT_TABLE), YEAR).drop("value_count")


def upsert_fact_revisions(
    spark: SparkSession,
    data_dir: str,
    loaded_until: datetime = datetime(2022, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Load facts as of ``loaded_until``, upsert the rest, and return the latest version per key."""
    tables = _create_temp_table_store(spark)
    facts = FeedStudy(spark, data_dir).facts(*updates.REVISION_ORDER)
    is_before_cutoff = F.col("published_at") < loaded_until
    updates.merge_revisions(tables, facts.filter(is_before_cutoff))
    updates.merge_revisions(tables, facts.filter(~is_before_cutoff))
    return tables.read(FACT_TABLE).select("row_id", *FACT_COLUMNS)


def upsert_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert API responses into the exported education data, keeping one row per place and year."""
    tables = _create_temp_table_store(spark)
    updates.init_current_education(tables, _read_education_export(spark, data_dir))
    updates.merge_education(tables, read_feed(spark, data_dir, "education_payloads"))
    return tables.read(updates.CURRENT_EDUCATION_TABLE).drop("arrival")


def switch_health_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the health table and return cell counts and no-doctor rates per place and year."""
    tables = _create_temp_table_store(spark)
    load_feed = partial(read_feed, spark, data_dir)
    read_wide = partial(load_feed, "health_wide")
    read_local = partial(load_feed, "health_local")
    loads.write_health_tables(tables, read_wide)
    loads.write_health_tables(tables, read_wide, read_local, layout="long")
    return health.cells_by_place(StoredStudy(tables).health_cells())


def update_published_mart(
    spark: SparkSession,
    data_dir: str,
    export_dir: str | None = None,
    store_dir: str | None = None,
    loaded_until: datetime = datetime(2024, 10, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Export the mart as of ``loaded_until``, merge later data, and return rows with their actions.

    The export persists after the job ends. Without ``export_dir``, it is written to a new
    subdirectory of the shared directory.
    """
    tables = (
        Stores.at(spark, store_dir).tables
        if store_dir
        else _create_temp_table_store(spark)
    )
    mart = PublishedMart(
        tables, CsvExport(spark, export_dir or new_persistent_path(spark))
    )
    mart.start(
        FeedPeriod(spark, data_dir, lambda arrived_at: arrived_at < loaded_until)
    )
    incremental_feeds = FeedPeriod(
        spark, data_dir, lambda arrived_at: arrived_at >= loaded_until
    )
    mart.update(FeedStudy(spark, data_dir), incremental_feeds)
    logger.info("the mart is exported to %s", mart.export.folder())
    return mart.read()
