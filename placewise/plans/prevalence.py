"""Disability prevalence: the mean figure of people with any disability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.functions.statistics import weighted_mean
from placewise.operators.lookup import LookupTable
from placewise.operators.ranking import get_top_n
from placewise.sources.disability import in_prevalence_stratum

PREVALENCE = "disability_prevalence"
YEAR = ["year"]
PLACE = ["state", "state_name"]
PLACE_YEAR = [*YEAR, *PLACE]

# Sources are joined on year and full place name, because only the facts have the state code.
NAME_YEAR = ["year", "state_name"]

TOP_PLACES = 10


def prevalence_value() -> Column:
    """Return ``data_value`` for facts in the prevalence stratum, and null otherwise."""
    return F.when(in_prevalence_stratum(), F.col("data_value"))


def _prevalence_aggregates() -> list[Column]:
    return [
        F.count("*").alias("fact_rows"),
        F.count(prevalence_value()).alias("value_count"),
        F.avg(prevalence_value()).alias(PREVALENCE),
    ]


def prevalence_by(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute prevalence per group, with total ``fact_rows`` and the contributing ``value_count``.

    Groups whose facts are all in other strata are kept, with a null prevalence.
    """
    return facts.groupBy(*keys).agg(*_prevalence_aggregates())


def prevalence_by_place_year(facts: DataFrame) -> DataFrame:
    """Compute :func:`prevalence_by` per place and year, optimized for downstream joins.

    Spark infers several year predicates from joins. It would push them through a grouping column
    to the raw rows and re-parse the year for each one. Aggregating the year blocks that pushdown.
    """
    grouped = facts.groupBy(F.col("year").alias("_year"), *PLACE)
    aggregated = grouped.agg(F.max("year").alias("year"), *_prevalence_aggregates())
    return aggregated.select(*PLACE_YEAR, "fact_rows", "value_count", PREVALENCE)


def roll_up(aggregated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up a :func:`prevalence_by` result to a coarser grain without rescanning the facts."""
    return aggregated.groupBy(*keys).agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.sum("value_count").alias("value_count"),
        weighted_mean(PREVALENCE, "value_count").alias(PREVALENCE),
    )


def sort_for_report(df: DataFrame) -> DataFrame:
    """Drop the count columns and sort by prevalence descending, with nulls first."""
    return df.drop("fact_rows", "value_count").orderBy(F.desc_nulls_first(PREVALENCE))


def place_trends(place_years: DataFrame) -> DataFrame:
    """Return the year coverage, regression slope and total change in prevalence per place."""
    valid_years = place_years.dropna(subset=["year", PREVALENCE])
    return valid_years.groupBy(*PLACE).agg(
        F.count("*").alias("year_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope(PREVALENCE, "year").alias("slope"),
        (F.max_by(PREVALENCE, "year") - F.min_by(PREVALENCE, "year")).alias(
            "total_change"
        ),
    )


def top_listed_states(
    facts: DataFrame, state_list: DataFrame, n: int = TOP_PLACES
) -> DataFrame:
    """Return the top ``n`` states by prevalence per year, excluding non-states and misspellings."""
    states = LookupTable(
        state_list.filter(F.col("kind") == "state").select(*PLACE), PLACE
    )
    place_years = prevalence_by_place_year(states.attach(facts, "left_semi"))
    valid_years = place_years.dropna(subset=["year", PREVALENCE])
    ranked = get_top_n(valid_years, PREVALENCE, ["state_name", "state"], n, by=YEAR)
    return ranked.select("year", "place_rank", *PLACE, PREVALENCE)
