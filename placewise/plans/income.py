"""Analysis of nationwide disability prevalence against regional income.

The income data has no place key, so year is the only join key. Joining raw rows would fan out each
fact to every region in its year; aggregating each side first gives the same means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewise.functions.statistics import weighted_mean
from placewise.plans.prevalence import PREVALENCE, prevalence_value

AVERAGE_INCOME = "avg_median_income"

# Only rows with this stratification contribute to the income averages.
REGION_STRATIFICATION = "Region"


def _filter_regions(income: DataFrame) -> DataFrame:
    return income.filter(F.col("stratification") == REGION_STRATIFICATION)


def income_by_year(income: DataFrame) -> DataFrame:
    """Return the mean of the regional median incomes for each year with regional data."""
    return (
        _filter_regions(income)
        .groupBy("year")
        .agg(F.avg("median_income").alias(AVERAGE_INCOME))
    )


def beside_prevalence(
    yearly_prevalence: DataFrame, yearly_income: DataFrame
) -> DataFrame:
    """Inner join prevalence and income on year."""
    return yearly_prevalence.join(yearly_income, "year").select(
        "year", PREVALENCE, AVERAGE_INCOME
    )


def _weighted_mean_by_year(df: DataFrame, value: Column, weight_col: str) -> DataFrame:
    weight = F.when(value.isNotNull() & (F.col(weight_col) > 0), F.col(weight_col))
    return df.groupBy("year").agg(
        weighted_mean(value, weight), F.coalesce(F.sum(weight), F.lit(0))
    )


def join_weighted_prevalence(facts: DataFrame, income: DataFrame) -> DataFrame:
    """Join the population-weighted yearly means of prevalence and income."""
    prevalence = _weighted_mean_by_year(facts, prevalence_value(), "weightednumber")
    regional_income = _weighted_mean_by_year(
        _filter_regions(income), F.col("median_income"), "population_thousands"
    )
    return prevalence.toDF("year", "weighted_prevalence", "fact_weight").join(
        regional_income.toDF("year", "weighted_income", "income_weight"), "year"
    )
