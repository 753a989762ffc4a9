"""Run the full descriptive analysis as a single job."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placewise.functions.numbers import format_decimal
from placewise.operators.correlation import correlate, correlation_matrix
from placewise.plans import education, health, income, mart
from placewise.plans.prevalence import PLACE, PREVALENCE, YEAR, sort_for_report, roll_up
from placewise.session import run_concurrently
from placewise.sources.csv_files import write_csv
from placewise.sources.study import Study
from placewise.workspace import materialize

logger = logging.getLogger(__name__)

MART_EXPORT = "analysis_mart_csv"

# Maps each driver's name in the summary to its column in the ``<name>_prevalence`` result.
_DRIVER_COLUMN_BY_SOURCE = {
    "education": education.EDUCATION_RATE,
    "health": health.NO_DOCTOR_RATE,
    "income": income.AVERAGE_INCOME,
}


def write_results(
    spark: SparkSession, output_dir: str, /, **results: DataFrame
) -> dict[str, DataFrame]:
    """Write each result to a new Parquet directory ``<output_dir>/<name>`` and read it back."""

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}")
        logger.info("wrote %s/%s", output_dir, name)
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    jobs = [partial(write_and_reload, name, df) for name, df in results.items()]
    return dict(zip(results, run_concurrently(spark, jobs), strict=True))


def write_report(study: Study, output_dir: str) -> DataFrame:
    """Write ten results under ``output_dir`` and return each driver's correlation with prevalence.

    Each source is opened, which validates it, before anything is written, and is scanned once.
    The mart is also exported to ``output_dir`` as CSV.
    Existing results at the same path raise an error and are never overwritten.
    """
    sources = mart.MartSources.of(study).materialized()
    place_years_df = sources.place_years
    compact_mart_df = materialize(mart.build_compact_mart(sources))
    with_education_df = education.join_prevalence(
        place_years_df, sources.education_rates
    )
    with_health_df = health.beside_prevalence(place_years_df, sources.no_doctor_rates)
    top_places_df = mart.top_places(compact_mart_df)
    saved_results = write_results(
        study.spark,
        output_dir,
        prevalence_by_state=sort_for_report(roll_up(place_years_df, PLACE)),
        education_prevalence=sort_for_report(with_education_df),
        health_prevalence=health.format_for_report(with_health_df),
        health_correlation_by_year=health.correlation_by_year(with_health_df),
        income_prevalence=income.beside_prevalence(
            roll_up(place_years_df, YEAR), sources.yearly_income
        ),
        analysis_mart=mart.build_published_mart(compact_mart_df),
        mart_correlations=mart.correlations(compact_mart_df),
        yearly_trends=mart.trends_over_years(compact_mart_df),
        top_states=top_places_df,
        top_states_correlations=correlation_matrix(
            top_places_df, mart.MEASURES, square=True
        ),
    )
    write_csv(saved_results["analysis_mart"], f"{output_dir}/{MART_EXPORT}")

    summary_dfs = (
        correlate(saved_results[f"{name}_prevalence"], measure, PREVALENCE).select(
            F.lit(name).alias("driver"),
            "*",
            format_decimal("correlation").alias("label"),
        )
        for name, measure in _DRIVER_COLUMN_BY_SOURCE.items()
    )
    return reduce(DataFrame.union, summary_dfs)
