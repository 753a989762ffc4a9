"""Audit and load delivered CSV files. A malformed file or line never blocks the others."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.session import run_concurrently
from placewise.sources import deliveries
from placewise.sources.deliveries import LINE_KEY, parse_file_lines, parse_headers
from placewise.stores import Stores
from placewise.stores.landing import LandingStore
from placewise.stores.tables import TableStore
from placewise.workspace import materialize

logger = logging.getLogger(__name__)

MALFORMED_LINES_TABLE = "malformed_lines"
AUDITED_LINES_TABLE = "last_audit_malformed_lines"

# Maps each dataset's target table to the function that parses its records.
DELIVERED_TABLES = {
    "delivered_facts": deliveries.delivered_facts,
    "delivered_income": deliveries.delivered_income,
    "delivered_health": deliveries.delivered_health_cells,
}


def _select_malformed_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("role") == "malformed").select(*LINE_KEY, "line")


def audit_files(files: DataFrame, quarantine: TableStore) -> DataFrame:
    """Return each file's status and its counts of columns, records and malformed lines.

    Malformed lines are quarantined with their file and line number. Files are parsed only once:
    valid records are aggregated into one row per file, while malformed lines keep their own rows.
    """
    file_key = ["file_id", "status", "column_count"]
    role = F.col("role")
    malformed_cols = [
        F.when(role == "malformed", F.col(name)).alias(name)
        for name in ("line_no", "line")
    ]
    counts_df = materialize(
        parse_file_lines(parse_headers(files))
        .groupBy(*file_key, role, *malformed_cols)
        .count()
    )
    quarantine.replace(AUDITED_LINES_TABLE, _select_malformed_lines(counts_df))

    def count_lines(line_role: str) -> Column:
        total = F.sum(F.when(role == line_role, F.col("count")).otherwise(0))
        return F.when(F.col("status") == "ok", total)

    return counts_df.groupBy(*file_key).agg(
        count_lines("record").alias("records"),
        count_lines("malformed").alias("malformed"),
    )


def _log_unusable_files(files: DataFrame) -> None:
    is_known_dataset = F.col("dataset").isin(*deliveries.DATASETS)
    status = F.when(is_known_dataset, F.col("status")).otherwise("unknown_dataset")
    unusable_df = (
        parse_headers(files)
        .select(status.alias("status"))
        .filter(F.col("status") != "ok")
    )
    for status, count in sorted(unusable_df.groupBy("status").count().collect()):
        logger.warning("deliveries: %d files not loaded, with status %s", count, status)


def load_landed(landing: LandingStore, stores: Stores) -> None:
    """Append records from unprocessed files in the landing store to their target tables.

    Only new files are read. A batch's malformed lines are quarantined last, which marks the batch
    as complete, so an interrupted load can be resumed without creating duplicates.
    """
    completed_batches = stores.quarantine.batches(MALFORMED_LINES_TABLE)
    for batch_id in sorted(landing.batches() - completed_batches):
        files = landing.files(batch_id)
        append_tasks = [
            partial(stores.tables.append, name, parse(files), batch_id)
            for name, parse in DELIVERED_TABLES.items()
        ]
        run_concurrently(
            files.sparkSession, [*append_tasks, partial(_log_unusable_files, files)]
        )
        malformed_df = _select_malformed_lines(parse_file_lines(parse_headers(files)))
        stores.quarantine.append(MALFORMED_LINES_TABLE, malformed_df, batch_id)


def land_and_load(files: DataFrame, store_dir: str) -> DataFrame:
    """Land files with previously unseen names, load their records and return the inventory."""
    landing = LandingStore(files.sparkSession, f"{store_dir}/landing")
    stores = Stores.at(files.sparkSession, store_dir)
    for action, count in sorted(
        landing.receive(files).groupBy("action").count().collect()
    ):
        logger.info("deliveries: %d %s", count, action)
    load_landed(landing, stores)
    return stores.inventory()
