"""The data mart of prevalence and its three drivers by place and year, and its summaries.

A place has one row per state code and education rate. Health access is joined by name to each of
that name's codes, so every row is also duplicated once per code. The *compact* mart stores each
row once with a ``copies`` count, which summaries use as a weight instead of expanding the rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.functions.numbers import round_two_decimals
from placewise.functions.statistics import has_variation, weighted_mean, z_score
from placewise.operators.correlation import correlation_matrix
from placewise.operators.ranking import get_top_n
from placewise.plans.education import EDUCATION_RATE, distinct_rates
from placewise.plans.health import NO_DOCTOR_RATE, no_doctor_by_name
from placewise.plans.income import AVERAGE_INCOME, income_by_year
from placewise.plans.prevalence import (
    NAME_YEAR,
    PLACE_YEAR,
    PREVALENCE,
    TOP_PLACES,
    prevalence_by_place_year,
)
from placewise.session import run_concurrently, get_shuffle_partitions
from placewise.sources.education import is_requested_year
from placewise.sources.study import Study
from placewise.workspace import materialize

DRIVERS = [NO_DOCTOR_RATE, AVERAGE_INCOME, EDUCATION_RATE]
DRIVER_Z_SCORE_COLUMNS = dict(
    zip(DRIVERS, ["no_doctor_z", "income_z", "education_z"], strict=True)
)
MEASURES = [*DRIVERS, PREVALENCE]

COPIES = "copies"

# Unique key of the expanded mart. Excludes floating-point sums, whose low-order bits can vary.
ROW_KEY = [*PLACE_YEAR, EDUCATION_RATE, "copy_no"]


@dataclass(frozen=True)
class MartSources:
    """The four sources, each aggregated to the grain at which it is joined into the mart."""

    place_years: DataFrame
    no_doctor_rates: DataFrame
    yearly_income: DataFrame
    education_rates: DataFrame

    @classmethod
    def of(cls, study: Study) -> MartSources:
        """Build lazy plans for the sources, opening them concurrently as file listing is slow."""
        loaders = [
            lambda: prevalence_by_place_year(study.facts()),
            lambda: no_doctor_by_name(study.health_cells()),
            lambda: income_by_year(study.income()),
            lambda: distinct_rates(study.education()),
        ]
        return cls(*run_concurrently(study.spark, loaders))

    def materialized(self) -> MartSources:
        """Return a materialized copy, so downstream queries share one scan of each source."""
        jobs = [partial(materialize, df) for df in vars(self).values()]
        return MartSources(*run_concurrently(self.place_years.sparkSession, jobs))


def build_compact_mart(sources: MartSources) -> DataFrame:
    """Inner join all sources for the requested years, returning the measures and ``copies``."""
    # The window runs over one row per state code and avoids a second scan of the facts.
    code_count = F.count("*").over(Window.partitionBy(*NAME_YEAR))
    # Broadcast at most one row per requested year; shuffling by year would limit parallelism.
    yearly_income = F.broadcast(sources.yearly_income.filter(is_requested_year()))
    return (
        sources.place_years.withColumns(
            {COPIES: code_count, PREVALENCE: round_two_decimals(PREVALENCE)}
        )
        .join(sources.no_doctor_rates, NAME_YEAR)
        .join(sources.education_rates, NAME_YEAR)
        .join(yearly_income, "year")
        .select(*PLACE_YEAR, *MEASURES, COPIES)
    )


def expand_mart_with_keys(compact_mart: DataFrame) -> DataFrame:
    """Explode the compact mart to one row per copy, uniquely identified by :data:`ROW_KEY`."""
    # The joins leave all codes for a name in one partition, so repartition before exploding.
    # Set the partition count explicitly, or Spark would size partitions by the pre-explode input.
    num_partitions = get_shuffle_partitions(compact_mart.sparkSession)
    repartitioned = compact_mart.repartition(
        num_partitions, *PLACE_YEAR, EDUCATION_RATE
    )
    return repartitioned.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), COPIES))
    ).drop(COPIES)


def build_published_mart(compact_mart: DataFrame) -> DataFrame:
    """Build the expanded mart, with the full name in both ``state`` and ``state_name``."""
    return (
        expand_mart_with_keys(compact_mart)
        .withColumn("state", F.col("state_name"))
        .drop("copy_no")
    )


def _weighted_means() -> list[Column]:
    return [
        weighted_mean(name, F.when(F.col(name).isNotNull(), F.col(COPIES))).alias(name)
        for name in MEASURES
    ]


def correlations(compact_mart: DataFrame) -> DataFrame:
    """Compute the lower triangle of the correlation matrix of the four measures."""
    return correlation_matrix(compact_mart, MEASURES, copies=COPIES)


def trends_over_years(compact_mart: DataFrame) -> DataFrame:
    """Return yearly means and driver z-scores, or no rows if there are fewer than two years."""
    # The unpartitioned window holds only one row per requested year.
    all_years = Window.partitionBy()

    def standardize(name: str) -> Column:
        mean = F.avg(name).over(all_years)
        stddev = F.stddev_pop(name).over(all_years)
        has_variance = has_variation(
            F.min(name).over(all_years), F.max(name).over(all_years)
        )
        return z_score(F.col(name), mean, stddev, has_variance).alias(
            DRIVER_Z_SCORE_COLUMNS[name]
        )

    return (
        compact_mart.groupBy("year")
        .agg(*_weighted_means())
        .select(
            "*", *map(standardize, DRIVERS), F.count("*").over(all_years).alias("years")
        )
        .filter(F.col("years") > 1)
        .drop("years")
    )


def place_averages(compact_mart: DataFrame) -> DataFrame:
    """Return the row count, distinct year count and mean of each measure per place."""
    # collect_set avoids a second shuffle and stays small, as the mart has only the requested years.
    year_count = F.size(F.collect_set("year")).cast("bigint")
    return compact_mart.groupBy("state_name").agg(
        F.sum(COPIES).alias("mart_rows"),
        year_count.alias("year_count"),
        *_weighted_means(),
    )


def top_places(compact_mart: DataFrame, n: int = TOP_PLACES) -> DataFrame:
    """Return the top ``n`` places by mean prevalence, with the means of their drivers."""
    ranked = get_top_n(place_averages(compact_mart), PREVALENCE, ["state_name"], n)
    return ranked.select("place_rank", "state_name", *MEASURES)


def find_duplicate_place_years(compact_mart: DataFrame) -> DataFrame:
    """Find place-years with multiple mart rows, which get extra weight in every mean and model."""
    duplicates = (
        compact_mart.groupBy(*NAME_YEAR, F.col(COPIES).alias("codes"))
        .count()
        .filter("count > 1")
    )
    return duplicates.selectExpr(
        *NAME_YEAR,
        "codes",
        "count DIV codes AS education_rates",
        "count * codes AS mart_rows",
    )


def _flag_has_values(df: DataFrame, measure: str, flag_col: str) -> DataFrame:
    """Return one row per state name and year, flagging whether any ``measure`` is non-null."""
    return df.groupBy(*NAME_YEAR).agg((F.count(measure) > 0).alias(flag_col))


def coverage(sources: MartSources) -> DataFrame:
    """Count the places with facts per year, and how many are in each other source and the mart."""
    places = (
        _flag_has_values(
            sources.place_years.dropna(subset=["year"]), PREVALENCE, "has_prevalence"
        )
        .join(sources.no_doctor_rates, NAME_YEAR, "left")
        .join(
            _flag_has_values(sources.education_rates, EDUCATION_RATE, "has_rate"),
            NAME_YEAR,
            "left",
        )
    )
    in_health = F.col(NO_DOCTOR_RATE).isNotNull()
    in_education = F.col("has_rate").isNotNull()
    yearly_counts = places.groupBy("year").agg(
        F.count("state_name").alias("places"),
        F.count_if(in_health).alias("with_health"),
        F.count_if(in_education).alias("with_education"),
        F.count_if(in_health & in_education & is_requested_year()).alias("matched"),
        F.count_if(
            in_health
            & F.col("has_rate")
            & F.col("has_prevalence")
            & is_requested_year()
        ).alias("filled"),
    )
    income = sources.yearly_income.withColumn("has_regions", F.lit(True))
    has_income = F.col("has_regions").isNotNull()
    return yearly_counts.join(income, "year", "left").select(
        "year",
        "places",
        "with_health",
        "with_education",
        has_income.alias("has_income"),
        F.when(has_income, F.col("matched")).otherwise(0).alias("in_mart"),
        F.when(F.col(AVERAGE_INCOME).isNotNull(), F.col("filled"))
        .otherwise(0)
        .alias("complete"),
    )
