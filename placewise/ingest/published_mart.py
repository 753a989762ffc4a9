"""Incremental updates of the stored mart and its CSV export from new facts and education data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.ingest.updates import year_partition_filter, count_rows_by_year
from placewise.operators.lookup import LookupTable
from placewise.plans.mart import (
    MEASURES,
    MartSources,
    build_compact_mart,
    build_published_mart,
)
from placewise.plans.prevalence import NAME_YEAR, PLACE, YEAR, prevalence_by_place_year
from placewise.sources.education import is_requested_year
from placewise.sources.layout import Field, conform_to_layout
from placewise.sources.study import Study
from placewise.stores.exports import CsvExport
from placewise.stores.tables import TableStore

# The compact mart, partitioned by year, with an ``action`` column for each row's update status.
MART_TABLE = "analysis_mart"

_EXPORT_LAYOUT = (
    Field("year", "int"),
    *map(Field, PLACE),
    *(Field(measure, "double") for measure in MEASURES),
)


class PublishedMart:
    """The mart table and its CSV export for consumers without Spark."""

    def __init__(self, tables: TableStore, export: CsvExport):
        self.tables = tables
        self.export = export

    def start(self, study: Study) -> None:
        """Create the mart table and its export from ``study``, skipping whichever exists."""
        if not self.tables.exists(MART_TABLE):
            compact_df = build_compact_mart(MartSources.of(study))
            self.tables.create(
                MART_TABLE, compact_df.withColumn("action", F.lit("kept")), YEAR
            )
        if self.export.folder() is None:
            self._export()

    def update(self, study: Study, changes: Study) -> None:
        """Recompute the place-year keys found in ``changes`` from the full ``study``.

        Only affected year partitions are rewritten. A key missing from the initial mart stays
        'inserted', so rerunning an update or resuming an interrupted one is idempotent.
        """
        keys_df = changes.facts().select(*NAME_YEAR)
        keys_df = keys_df.union(changes.education().select("year", "state"))
        affected_keys = LookupTable(
            keys_df.filter(is_requested_year()).dropna().distinct(), NAME_YEAR
        )
        year_filter = year_partition_filter(count_rows_by_year(affected_keys.table))
        place_years_df = prevalence_by_place_year(study.facts().filter(year_filter))
        sources = replace(
            MartSources.of(study),
            place_years=affected_keys.attach(place_years_df, "left_semi"),
        )

        is_inserted = F.coalesce("action", F.lit("inserted")) == "inserted"
        recomputed_df = build_compact_mart(sources).join(
            self._actions(), NAME_YEAR, "left"
        )
        recomputed_df = recomputed_df.withColumn(
            "action", F.when(is_inserted, "inserted").otherwise("refreshed")
        )
        unchanged_df = affected_keys.attach(
            self.tables.read(MART_TABLE).filter(year_filter), "left_anti"
        )
        self.tables.replace_partitions(
            MART_TABLE, unchanged_df.unionByName(recomputed_df), YEAR
        )
        self._export()

    def read(self) -> DataFrame:
        """Return the typed export rows with an ``action`` of 'inserted', 'refreshed' or 'kept'."""
        export_df = conform_to_layout(self.export.read(), _EXPORT_LAYOUT)
        return LookupTable(self._actions(), NAME_YEAR).attach(export_df)

    def _actions(self) -> DataFrame:
        return self.tables.read(MART_TABLE).select(*NAME_YEAR, "action").distinct()

    def _export(self) -> None:
        mart_df = build_published_mart(self.tables.read(MART_TABLE))
        self.export.replace(mart_df.select(*(field.name for field in _EXPORT_LAYOUT)))
