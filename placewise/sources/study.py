"""Provide typed input tables for analyses and models, backed by raw feeds or a table store."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from placewise.sources import disability, education, health, income
from placewise.sources.feeds import read_feed, require_columns
from placewise.stores.tables import TableStore


class Study(ABC):
    """Interface to the four sources. Reads fail if a source or a required column is missing."""

    spark: SparkSession

    @abstractmethod
    def facts(self, *passthrough_columns: str) -> DataFrame:
        """Return the disability facts, with any ``passthrough_columns`` from the source first."""

    @abstractmethod
    def prevalence_facts(self, *passthrough_columns: str) -> DataFrame:
        """Those of :meth:`facts` that are about people with any disability."""

    @abstractmethod
    def income(self) -> DataFrame:
        """Return median income by year and population group."""

    @abstractmethod
    def health_cells(self) -> DataFrame:
        """Return the health data for all places in long format."""

    @abstractmethod
    def education(self) -> DataFrame:
        """Return the percentage of adults with a degree by year and place, including duplicates."""


class FeedStudy(Study):
    """Reads the raw feeds in ``data_dir`` and converts them to their typed schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def feed(self, name: str) -> DataFrame:
        """Read a raw feed without transforming it."""
        return read_feed(self.spark, self.data_dir, name)

    def facts(self, *passthrough_columns: str) -> DataFrame:
        return disability.typed_facts(self.feed("disability_raw"), passthrough_columns)

    def prevalence_facts(self, *passthrough_columns: str) -> DataFrame:
        return disability.prevalence_facts(
            self.feed("disability_raw"), passthrough_columns
        )

    def income(self) -> DataFrame:
        return income.typed_income(self.feed("income_raw"))

    def health_cells(self) -> DataFrame:
        return health.union_health_cells(
            self.feed("health_wide"), self.feed("health_local")
        )

    def education(self) -> DataFrame:
        return education.extract_accepted_records(self.feed("education_payloads"))


class FeedPeriod(FeedStudy):
    """Reads the raw feeds, filtering disability records and education responses by arrival time."""

    _ARRIVAL_TIMES = {
        "disability_raw": "published_at",
        "education_payloads": "fetched_at",
    }

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        time_predicate: Callable[[Column], Column],
    ):
        super().__init__(spark, data_dir)
        self.is_within = time_predicate

    def feed(self, name: str) -> DataFrame:
        df = super().feed(name)
        timestamp_column = self._ARRIVAL_TIMES.get(name)
        return (
            df.filter(self.is_within(df[timestamp_column])) if timestamp_column else df
        )


class StoredStudy(Study):
    """Reads the tables written by a load job.

    A long-format health table covers all places. A wide-format one is combined with the local
    health table, if that exists.
    """

    def __init__(self, tables: TableStore):
        self.spark = tables.spark
        self.tables = tables

    def facts(self, *passthrough_columns: str) -> DataFrame:
        return self._columns(
            disability.FACT_TABLE, [*passthrough_columns, *disability.FACT_COLUMNS]
        )

    def prevalence_facts(self, *passthrough_columns: str) -> DataFrame:
        return self.facts(*passthrough_columns).filter(
            disability.in_prevalence_stratum()
        )

    def income(self) -> DataFrame:
        return self._columns(
            income.INCOME_TABLE, [field.name for field in income.INCOME_LAYOUT]
        )

    def health_cells(self) -> DataFrame:
        health_df = self.tables.read(health.HEALTH_TABLE)
        if health.is_long_format(health_df):
            return health.long_cells(health_df)
        unpivoted_df = health.unpivot_wide_table(health_df)
        if not self.tables.exists(health.LOCAL_HEALTH_TABLE):
            return unpivoted_df
        return unpivoted_df.unionByName(
            self._columns(health.LOCAL_HEALTH_TABLE, health.CELL_COLUMNS)
        )

    def education(self) -> DataFrame:
        return self._columns(education.EDUCATION_TABLE, education.FIGURE_COLUMNS)

    def _columns(self, table: str, columns: list[str]) -> DataFrame:
        df = self.tables.read(table)
        require_columns(df, columns, table)
        return df.select(*columns)
