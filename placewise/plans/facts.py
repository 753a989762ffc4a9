"""Analyses at the grain of individual fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placewise.functions.statistics import weighted_mean, z_score
from placewise.operators.lookup import LookupTable
from placewise.plans.education import mean_rates
from placewise.plans.health import no_doctor_by_name
from placewise.plans.income import income_by_year
from placewise.plans.mart import DRIVERS
from placewise.plans.prevalence import NAME_YEAR, YEAR
from placewise.session import run_concurrently
from placewise.sources.disability import STRATUM, in_prevalence_stratum
from placewise.sources.study import Study

QUESTION = ["indicator", "response"]

# Fact columns required as model input.
SCORED_COLUMNS = ["row_id", *NAME_YEAR, "data_value"]

# A theta sketch with 2^14 entries is exact up to that cardinality, with about 0.8% error above it.
# Unlike HyperLogLog's running estimate, it depends only on the set of values.
SKETCH_BITS = 14
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_ACCURACY = 1000


class DriverLookup:
    """Health access, income and education lookups, computed once and reused to enrich facts."""

    def __init__(self, study: Study):
        def build_place_lookup() -> LookupTable:
            health = no_doctor_by_name(study.health_cells())
            return LookupTable(
                health.join(mean_rates(study.education()), NAME_YEAR, "full"), NAME_YEAR
            )

        def build_year_lookup() -> LookupTable:
            return LookupTable(income_by_year(study.income()), YEAR)

        self._by_place, self._by_year = run_concurrently(
            study.spark, [build_place_lookup, build_year_lookup]
        )

    def attach(self, facts: DataFrame) -> DataFrame:
        """Left join the three drivers to ``facts``, one row per fact, with nulls if unmatched."""
        return self._by_year.attach(self._by_place.attach(facts)).select(
            *facts.columns, *DRIVERS
        )

    def complete_facts(self, facts: DataFrame) -> DataFrame:
        """Return the facts usable as model input: those with a value and all three drivers."""
        return self.attach(facts.select(*SCORED_COLUMNS)).dropna(
            subset=["data_value", *DRIVERS]
        )


def _overall_z_score(value: Column, group_stats: DataFrame) -> Column:
    """Compute the z-score of ``value`` across all facts from per-group statistics."""
    mean = group_stats.agg(weighted_mean("mean", "size")).scalar()
    mean_squared_deviation = F.col("variance") + (F.col("mean") - mean) ** 2
    stddev = group_stats.agg(
        F.sqrt(weighted_mean(mean_squared_deviation, "size"))
    ).scalar()
    return z_score(
        value, mean, stddev, group_stats.agg(F.max("high") > F.min("low")).scalar()
    )


def z_scores(facts: DataFrame) -> DataFrame:
    """Compute each fact's z-score, both overall and within its indicator and response.

    Statistics are aggregated and joined back, since a window would put a whole group in one task.
    """
    value = F.col("data_value")
    values = facts.select("row_id", value, *QUESTION)
    group_stats = values.groupBy(*QUESTION).agg(
        F.count(value).alias("size"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    stats_lookup = LookupTable(group_stats, QUESTION, null_safe=True)
    indicator_z = z_score(
        value, F.col("mean"), F.sqrt("variance"), F.col("high") > F.col("low")
    )
    return stats_lookup.attach(values).select(
        "row_id",
        value,
        _overall_z_score(value, stats_lookup.table).alias("overall_z"),
        indicator_z.alias("indicator_z"),
    )


def stratum_gaps(facts: DataFrame) -> DataFrame:
    """Per question, answer and stratum: the mean, and its gap to people with any disability."""
    strata = facts.groupBy(*QUESTION, *STRATUM).agg(
        F.count("data_value").alias("value_count"),
        F.avg("data_value").alias("mean_value"),
    )
    # The window runs over one aggregated row per stratum, not the raw facts.
    question_window = Window.partitionBy(*QUESTION)
    baseline = F.max(F.when(in_prevalence_stratum(), F.col("mean_value"))).over(
        question_window
    )
    return strata.withColumn("gap", F.col("mean_value") - baseline)


def estimate_distinct_counts(facts: DataFrame) -> DataFrame:
    """Count facts exactly and estimate distinct places, indicators and row IDs for each year."""
    columns_by_alias = {
        "places": "state_name",
        "indicators": "indicator",
        "distinct_rows": "row_id",
    }
    estimates = [
        F.theta_sketch_estimate(F.theta_sketch_agg(column, SKETCH_BITS)).alias(alias)
        for alias, column in columns_by_alias.items()
    ]
    return facts.groupBy("year").agg(F.count("*").alias("fact_rows"), *estimates)


def value_quantiles(facts: DataFrame) -> DataFrame:
    """Return the value count, min, max and approximate quantiles per year and category.

    Groups with only null values are omitted.
    """
    quantiles = F.percentile_approx(
        "data_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    group_stats = facts.groupBy("year", "category").agg(
        F.count("data_value").alias("value_count"),
        F.min("data_value").alias("min_value"),
        quantiles.alias("quantiles"),
        F.max("data_value").alias("max_value"),
    )
    quantile_cols = [
        F.get("quantiles", index).alias(name) for index, name in enumerate(QUANTILES)
    ]
    return group_stats.filter(F.col("value_count") > 0).select(
        "year", "category", "value_count", "min_value", *quantile_cols, "max_value"
    )
