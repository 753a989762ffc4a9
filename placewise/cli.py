"""The command line. A job that fails ends with its error and a non-zero exit status."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from placewise.ingest import loads, updates
from placewise.ingest import queries as ingest_queries
from placewise.ingest.deliveries import land_and_load
from placewise.models import queries as model_queries
from placewise.models.prevalence import write_model_report
from placewise.plans import quality
from placewise.plans import queries as plan_queries
from placewise.plans.report import write_report
from placewise.session import create_small_dataframe, start_session
from placewise.sources import education
from placewise.sources.csv_files import read_csv, read_csv_inferred
from placewise.sources.disability import typed_facts
from placewise.sources.inbox import read_deliveries, read_api_responses
from placewise.sources.study import FeedStudy, StoredStudy, Study
from placewise.stores import Stores
from placewise.stores.database import SETTINGS_PREFIX, Database
from placewise.streaming import queries as stream_queries
from placewise.streaming.target import StreamTarget

logger = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100

Options = argparse.Namespace


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions that some ``queries`` modules define, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


BATCH_QUERIES = discover_queries(ingest_queries, plan_queries, model_queries)
STREAM_QUERIES = discover_queries(stream_queries)


def _get_source_locations(options: Options) -> loads.SourceLocations:
    return loads.SourceLocations(
        options.disability,
        options.income,
        options.health,
        options.education,
        options.local_health,
        options.health_layout,
    )


def _load_study(spark: SparkSession, options: Options) -> Study:
    if options.feeds:
        return FeedStudy(spark, options.feeds)
    return StoredStudy(Stores.at(spark, options.store).tables)


def _profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    quality.sample_tables(tables).show(MAX_DISPLAY_ROWS, truncate=160)
    return quality.profile_tables(tables)


def refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Empty the stores and load all sources."""
    return loads.refresh(
        Stores.at(spark, options.store), _get_source_locations(options)
    )


def resume(spark: SparkSession, options: Options) -> DataFrame:
    """Load only the tables that are missing, as after a load that stopped."""
    loaded = loads.load_missing_tables(
        Stores.at(spark, options.store), _get_source_locations(options)
    )
    return create_small_dataframe(spark, loaded, loads.LOAD_RESULT_SCHEMA)


def load_deliveries(spark: SparkSession, options: Options) -> DataFrame:
    """Land the delivered CSV files that are new and append their records."""
    return land_and_load(read_deliveries(spark, options.deliveries), options.store)


def reload_year(spark: SparkSession, options: Options) -> DataFrame:
    """Replace one year of the stored facts with that year of the disability source."""
    stores = Stores.at(spark, options.store)
    raw = read_csv(spark, options.disability)
    updates.overwrite_year_partition(stores.tables, typed_facts(raw), options.year)
    return stores.inventory()


def merge_revisions(spark: SparkSession, options: Options) -> DataFrame:
    """Merge the disability feed into a fact table that holds each figure's latest version."""
    stores = Stores.at(spark, options.store)
    feeds = FeedStudy(spark, options.feeds)
    updates.merge_revisions(stores.tables, feeds.facts(*updates.REVISION_ORDER))
    return stores.inventory()


def merge_education(spark: SparkSession, options: Options) -> DataFrame:
    """Merge API replies into the current education figures, which start from the documents."""
    stores = Stores.at(spark, options.store)
    documents = stores.documents.read(education.EDUCATION_COLLECTION)
    updates.init_current_education(stores.tables, documents)
    updates.merge_education(stores.tables, read_api_responses(spark, options.education))
    return stores.tables.read(updates.CURRENT_EDUCATION_TABLE).groupBy("action").count()


def update_mart(spark: SparkSession, options: Options) -> DataFrame:
    """Update the stored mart where figures or replies have arrived, and replace its CSV export."""
    locations = options.feeds, options.export, options.store
    mart = ingest_queries.update_published_mart(spark, *locations, options.since)
    return mart.groupBy("action").count()


def inventory(spark: SparkSession, options: Options) -> DataFrame:
    """List the stored tables, collections and quarantined input with their sizes."""
    return Stores.at(spark, options.store).inventory()


def drop(spark: SparkSession, options: Options) -> DataFrame:
    """Drop one table or collection, or empty the stores, and list what is left."""
    stores = Stores.at(spark, options.store)
    if options.all:
        stores.clear()
    elif options.table is not None:
        logger.info("table %s: %s", options.table, stores.tables.drop(options.table))
    else:
        outcome = stores.documents.drop(options.collection)
        logger.info("collection %s: %s", options.collection, outcome)
    return stores.inventory()


def unused(spark: SparkSession, options: Options) -> DataFrame:
    """List the folders that no table uses any more, for a retention policy to remove."""
    folders = Stores.at(spark, options.store).unused_folders()
    return create_small_dataframe(
        spark, [(folder,) for folder in folders], "folder string"
    )


def explore(spark: SparkSession, options: Options) -> DataFrame:
    """Show sample rows, inferred types and null counts of CSV files that are not loaded yet."""
    return _profile_tables({options.csv: read_csv_inferred(spark, options.csv)})


def profile(spark: SparkSession, options: Options) -> DataFrame:
    """Show sample rows, types and null counts of every stored table."""
    tables = Stores.at(spark, options.store).tables
    stored = {name: tables.read(name) for name in tables.names()}
    if not stored:
        raise ValueError(f"no tables are stored at {options.store}")
    return _profile_tables(stored)


def sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run an SQL statement over the stored tables."""
    return Stores.at(spark, options.store).tables.sql(options.statement)


def publish(spark: SparkSession, options: Options) -> DataFrame:
    """Copy the stored tables that it lacks to the database set in spark.placewise.jdbc.*."""
    tables = Stores.at(spark, options.store).tables
    database = Database.from_settings(spark)
    if database is None:
        raise ValueError(f"name the database in the setting {SETTINGS_PREFIX}url")
    if options.replace:
        database.drop_all(tables.names())
    actions = [
        (name, database.create(name, tables.read(name))) for name in tables.names()
    ]
    return create_small_dataframe(spark, actions, "table_name string, action string")


def report(spark: SparkSession, options: Options) -> DataFrame:
    """Write all results of the descriptive analysis."""
    return write_report(_load_study(spark, options), options.results)


def models(spark: SparkSession, options: Options) -> DataFrame:
    """Train and compare the three models, write all reports on them and save the best."""
    return write_model_report(_load_study(spark, options), options.results)[
        "model_comparison"
    ]


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a single query over the raw feeds."""
    return BATCH_QUERIES[options.name](spark, options.feeds)


def stream(spark: SparkSession, options: Options) -> DataFrame:
    """Bring a streamed table up to date with the feeds, once or at an interval."""
    target = StreamTarget.at(
        spark, options.store, options.interval, options.files_per_batch
    )
    return STREAM_QUERIES[options.name](spark, options.feeds, target)


_LOCATION_HELP = {
    "store": "folder of the table and document stores",
    "feeds": "folder of the raw Parquet feeds",
    "results": "new folder for the results",
    "export": "folder of the CSV export, with a numbered subfolder for each version",
    "csv": "CSV file, folder or pattern",
    "disability": "disability CSV file, folder or pattern",
    "income": "income CSV file, folder or pattern",
    "health": "health CSV file, folder or pattern, with a column per state",
    "education": "replies of the education API: a folder of YEAR/*.json, or a .parquet feed",
    "deliveries": "delivered files: a folder of DATASET/*.csv, or a .parquet feed",
}


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, named and described after its function."""
    parser = argparse.ArgumentParser(prog="placewise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add(job: Callable, *locations: str) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        for location in locations:
            command.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        command.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        command.set_defaults(job=job, store=None)
        return command

    for job in (refresh, resume):
        command = add(job, "store", "disability", "income", "health", "education")
        command.add_argument(
            "--local-health", help="health CSV of the local areas, a row per area"
        )
        hint = "a column per state, or one table with a row per place, which replaces a wide one"
        layouts = loads.HEALTH_LAYOUTS
        command.add_argument(
            "--health-layout", choices=layouts, default=layouts[0], help=hint
        )
    add(load_deliveries, "store", "deliveries")
    add(reload_year, "store", "disability").add_argument("year", type=int)
    add(merge_revisions, "store", "feeds")
    add(merge_education, "store", "education")
    hint = "the stored mart has all that arrived before this time, such as 2024-10-01T00:00+00:00"
    command = add(update_mart, "store", "feeds", "export")
    command.add_argument(
        "--since", required=True, type=datetime.fromisoformat, help=hint
    )

    for job in (inventory, unused, profile):
        add(job, "store")
    dropped = add(drop, "store").add_mutually_exclusive_group(required=True)
    dropped.add_argument("--table")
    dropped.add_argument("--collection")
    dropped.add_argument("--all", action="store_true")
    add(explore, "csv")
    add(sql, "store").add_argument("statement")
    command = add(publish, "store")
    command.add_argument(
        "--replace", action="store_true", help="first drop this store's tables"
    )

    for job in (report, models):
        source = add(job, "results").add_mutually_exclusive_group(required=True)
        for location in ("feeds", "store"):
            source.add_argument(f"--{location}", help=_LOCATION_HELP[location])
    command = add(query, "feeds")
    command.add_argument(
        "name", choices=BATCH_QUERIES, metavar="name", help="%(choices)s"
    )
    command = add(stream, "feeds", "store")
    command.add_argument(
        "name", choices=STREAM_QUERIES, metavar="name", help="%(choices)s"
    )
    command.add_argument(
        "--interval", help="keep running, with a batch every '5 minutes' or so"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in portions"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the job that ``arguments`` name, in a new session unless one is given."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("placewise").setLevel(logging.INFO)
    spark = spark or start_session(lasting_catalog=options.store is not None)
    result = options.job(spark, options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=160)
