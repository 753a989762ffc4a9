"""Analysis of disability prevalence against the share of adults with a degree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.functions.numbers import round_two_decimals
from placewise.operators.correlation import fit_linear_trend
from placewise.plans.prevalence import NAME_YEAR, PLACE_YEAR, PREVALENCE, prevalence_by
from placewise.sources.education import PERCENT

EDUCATION_RATE = "education_rate"

# A place-year is highlighted if its prevalence exceeds this percentage of the maximum.
NOTABLE_PERCENT = 98


def _select_rates(education: DataFrame) -> DataFrame:
    return education.select("year", "state", PERCENT).toDF(*NAME_YEAR, EDUCATION_RATE)


def distinct_rates(education: DataFrame) -> DataFrame:
    """Return the distinct education rates per place and year, including nulls."""
    return _select_rates(education).distinct()


def mean_rates(education: DataFrame) -> DataFrame:
    """Return the mean education rate per place and year, including duplicates in the mean."""
    return (
        _select_rates(education)
        .groupBy(*NAME_YEAR)
        .agg(F.avg(EDUCATION_RATE).alias(EDUCATION_RATE))
    )


def join_prevalence(place_years: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each place's yearly prevalence, rounded to two decimals, to its distinct ``rates``."""
    return place_years.join(rates, NAME_YEAR).select(
        *PLACE_YEAR, EDUCATION_RATE, round_two_decimals(PREVALENCE).alias(PREVALENCE)
    )


def trends_by_indicator(facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Regress each indicator's place-year means on ``rates``, returning the fit and correlation."""
    means = prevalence_by(facts, ["indicator", *NAME_YEAR])
    pairs = means.dropna(subset=["indicator", PREVALENCE]).join(
        rates.dropna(), NAME_YEAR
    )
    return fit_linear_trend(pairs, EDUCATION_RATE, PREVALENCE, by=["indicator"])
