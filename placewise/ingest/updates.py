"""Updates to stored tables. Each is idempotent and safe to rerun after an interruption."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.operators.versions import latest_per_key, merge_latest
from placewise.session import run_concurrently
from placewise.sources import education
from placewise.sources.disability import (
    FACT_TABLE,
    FIGURE_KEY,
    LOOKUP_COLUMNS,
    lookup_table,
)
from placewise.sources.education import ARRIVAL_ORDER, PERCENT
from placewise.sources.feeds import require_columns
from placewise.stores.tables import TableStore

# Sort columns that order the versions of a record from oldest to newest.
REVISION_ORDER = ["published_at", "row_id"]

CURRENT_EDUCATION_TABLE = "education_current"
EDUCATION_KEY = ["year", "state"]


def count_rows_by_year(df: DataFrame) -> dict[int | None, int]:
    """Return the row count for each year partition."""
    return dict(df.groupBy("year").count().collect())


def year_partition_filter(years: Collection[int | None]) -> Column:
    """Build a predicate that matches ``years`` and allows partition pruning."""
    matches_year = F.col("year").isin([year for year in years if year is not None])
    return matches_year | F.col("year").isNull() if None in years else matches_year


def overwrite_year_partition(tables: TableStore, facts: DataFrame, year: int) -> None:
    """Overwrite only the ``year`` partition of the fact table with the matching rows of ``facts``.

    Any existing lookup tables are rebuilt from the updated fact table.
    """
    year_facts = facts.filter(F.col("year") == year)
    if year_facts.isEmpty():
        tables.drop_partition(FACT_TABLE, {"year": year})
    else:
        tables.replace_partitions(FACT_TABLE, year_facts, ["year"])
    stored_df = tables.read(FACT_TABLE)
    lookup_names = filter(tables.exists, LOOKUP_COLUMNS)
    jobs = [
        partial(tables.replace, name, lookup_table(stored_df, name))
        for name in lookup_names
    ]
    run_concurrently(tables.spark, jobs)


def merge_revisions(tables: TableStore, facts: DataFrame) -> None:
    """Upsert ``facts`` into the fact table, keeping the latest version per key.

    Both the batch and the table must have the :data:`REVISION_ORDER` columns, so that batches can
    arrive out of order or be replayed. Only the year partitions in the batch are rewritten.
    """
    if tables.exists(FACT_TABLE):
        counts = count_rows_by_year(facts)
        stored_df = tables.read(FACT_TABLE).filter(year_partition_filter(counts))
        require_columns(stored_df, REVISION_ORDER, FACT_TABLE)
        latest_df = merge_latest(
            stored_df, facts, sum(counts.values()), FIGURE_KEY, REVISION_ORDER
        )
    else:
        latest_df = latest_per_key(facts, FIGURE_KEY, REVISION_ORDER)
    tables.replace_partitions(FACT_TABLE, latest_df, ["year"])


def init_current_education(tables: TableStore, documents: DataFrame) -> str:
    """Initialize the current education table from the latest document per place and year."""
    records = education.parse_documents(documents).dropna(subset=EDUCATION_KEY)
    latest_df = latest_per_key(records.drop("_id"), EDUCATION_KEY, ["doc_id"]).drop(
        "doc_id"
    )
    null_arrival = F.lit(None).cast(
        "struct<fetched_at: timestamp, fetch_id: bigint, item_no: int>"
    )
    initial_df = latest_df.withColumns(
        {"action": F.lit("kept"), "arrival": null_arrival}
    )
    return tables.create(CURRENT_EDUCATION_TABLE, initial_df)


def merge_education(tables: TableStore, payloads: DataFrame) -> None:
    """Upsert the latest record per place and year in ``payloads`` into the current education table.

    The ``action`` column holds the outcome: 'inserted', 'updated', 'unchanged', or 'kept' if there
    is no incoming record or it is older than the stored ``arrival``.
    Replaying the record that a row came from preserves its action.
    """

    def prepare_join_side(df: DataFrame, alias: str, *extra_columns: str) -> DataFrame:
        values = F.struct("state_code", PERCENT).alias("values")
        return df.select(
            *EDUCATION_KEY, F.struct(values, "arrival").alias(alias), *extra_columns
        )

    records = education.extract_accepted_records(payloads).dropna(subset=EDUCATION_KEY)
    latest_df = latest_per_key(records, EDUCATION_KEY, ARRIVAL_ORDER)
    joined_df = prepare_join_side(
        tables.read(CURRENT_EDUCATION_TABLE), "old", "action"
    ).join(
        prepare_join_side(
            latest_df.withColumn("arrival", F.struct(*ARRIVAL_ORDER)), "new"
        ),
        EDUCATION_KEY,
        "full",
    )
    old, new = F.col("old"), F.col("new")
    keep_old = new.isNull() | (new["arrival"] < old["arrival"])
    action = (
        F.when(old.isNull(), "inserted")
        .when(keep_old, "kept")
        .when(new == old, F.col("action"))
        .when(new["values"] == old["values"], "unchanged")
        .otherwise("updated")
    )
    merged_df = joined_df.withColumn(
        "winner", F.when(keep_old, old).otherwise(new)
    ).select(
        *EDUCATION_KEY, "winner.values.*", action.alias("action"), "winner.arrival"
    )
    tables.replace(CURRENT_EDUCATION_TABLE, merged_df)
