"""Analysis and data quality queries over a directory of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placewise.operators.bootstrap import bootstrap_trend_band
from placewise.operators.correlation import (
    correlation_matrix,
    fit_linear_trend,
    wide_correlations,
)
from placewise.operators.ranking import filter_near_maximum
from placewise.plans import education, facts, health, income, mart, prevalence, quality
from placewise.plans.education import EDUCATION_RATE
from placewise.plans.prevalence import (
    PLACE,
    PLACE_YEAR,
    PREVALENCE,
    YEAR,
    prevalence_by,
)
from placewise.plans.report import write_report
from placewise.sources.csv_files import write_csv
from placewise.sources.disability import STRATUM
from placewise.sources.feeds import read_feed
from placewise.sources.health import place_columns, typed_wide
from placewise.sources.study import FeedStudy, Study
from placewise.workspace import materialize, create_scratch_dir


def _place_years(study: Study) -> DataFrame:
    return prevalence.prevalence_by_place_year(study.facts())


def _with_education(study: Study) -> DataFrame:
    rates_df = education.distinct_rates(study.education())
    return education.join_prevalence(_place_years(study), rates_df)


def _with_health(study: Study, keep_unmatched: str = "neither") -> DataFrame:
    rates_df = health.no_doctor_by_name(study.health_cells())
    return health.beside_prevalence(_place_years(study), rates_df, keep_unmatched)


def _build_compact_mart(study: Study) -> DataFrame:
    return mart.build_compact_mart(mart.MartSources.of(study))


def prevalence_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's prevalence across all years, highest first, e.g. for a choropleth map."""
    return prevalence.sort_for_report(
        prevalence_by(FeedStudy(spark, data_dir).facts(), PLACE)
    )


def prevalence_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prevalence by place and year, highest first."""
    return prevalence.sort_for_report(_place_years(FeedStudy(spark, data_dir)))


def state_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's linear prevalence trend, in percentage points per year."""
    return prevalence.place_trends(_place_years(FeedStudy(spark, data_dir)))


def top_states_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's ten officially listed states with the highest prevalence."""
    study = FeedStudy(spark, data_dir)
    return prevalence.top_listed_states(
        study.prevalence_facts(), study.feed("state_list")
    )


def education_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prevalence and the share of adults with a degree, by place and year."""
    return prevalence.sort_for_report(_with_education(FeedStudy(spark, data_dir)))


def education_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares fit and correlation of prevalence against the education rate."""
    return fit_linear_trend(
        _with_education(FeedStudy(spark, data_dir)), EDUCATION_RATE, PREVALENCE
    )


def education_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the education trend line's 95% bootstrap confidence band over the range of rates."""
    points_df = _with_education(FeedStudy(spark, data_dir))
    return bootstrap_trend_band(
        points_df, EDUCATION_RATE, PREVALENCE, keys=[*PLACE_YEAR, EDUCATION_RATE]
    )


def notable_prevalence_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the education analysis points within 2% of the maximum prevalence, for labeling."""
    points_df = _with_education(FeedStudy(spark, data_dir))
    return filter_near_maximum(points_df, PREVALENCE, education.NOTABLE_PERCENT)


def indicator_education_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's linear fit and correlation against the education rate."""
    study = FeedStudy(spark, data_dir)
    rates_df = education.distinct_rates(study.education())
    return education.trends_by_indicator(study.prevalence_facts(), rates_df)


def no_doctor_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of adults without a personal doctor, by place and year."""
    return health.no_doctor_by_place(FeedStudy(spark, data_dir).health_cells()).drop(
        "cell_count"
    )


def health_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prevalence and the share of adults without a personal doctor, by place and year."""
    return health.format_for_report(_with_health(FeedStudy(spark, data_dir)))


def health_prevalence_outer(
    spark: SparkSession, data_dir: str, keep_unmatched: str = "both"
) -> DataFrame:
    """Outer join prevalence and the no-doctor rate on place and year."""
    return _with_health(FeedStudy(spark, data_dir), keep_unmatched)


def health_correlation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly correlation of the no-doctor rate with prevalence, and its direction."""
    return health.correlation_by_year(_with_health(FeedStudy(spark, data_dir)))


def health_yearly_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly mean no-doctor rate and prevalence with 95% bootstrap confidence intervals."""
    return health.yearly_confidence_intervals(_with_health(FeedStudy(spark, data_dir)))


def health_metric_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all health metrics for correlation with prevalence."""
    study = FeedStudy(spark, data_dir)
    return health.screen_metrics(study.health_cells(), _place_years(study))


def health_state_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of health metric values for each pair of states."""
    wide_df = typed_wide(read_feed(spark, data_dir, "health_wide"))
    return wide_correlations(wide_df, sorted(place_columns(wide_df)))


def income_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nationwide prevalence and the average regional median income, by year."""
    study = FeedStudy(spark, data_dir)
    yearly_income_df = income.income_by_year(study.income())
    return income.beside_prevalence(
        prevalence_by(study.facts(), YEAR), yearly_income_df
    )


def weighted_income_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population-weighted prevalence and income by year."""
    study = FeedStudy(spark, data_dir)
    return income.join_weighted_prevalence(study.facts(), study.income())


def analysis_mart(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Return prevalence and its three drivers by place and year, and export them as CSV."""
    mart_df = materialize(
        mart.build_published_mart(_build_compact_mart(FeedStudy(spark, data_dir)))
    )
    write_csv(mart_df, export_dir or f"{create_scratch_dir(spark)}/analysis_mart")
    return mart_df


def mart_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six pairwise correlations between the mart's four measures."""
    return mart.correlations(_build_compact_mart(FeedStudy(spark, data_dir)))


def mart_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places covered by the mart and by each source, per year."""
    return mart.coverage(mart.MartSources.of(FeedStudy(spark, data_dir)))


def mart_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's duplicate place-year keys and the cause of the join fan-out."""
    return mart.find_duplicate_place_years(
        _build_compact_mart(FeedStudy(spark, data_dir))
    )


def yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's yearly means, with the drivers as z-scores so they can share an axis."""
    return mart.trends_over_years(_build_compact_mart(FeedStudy(spark, data_dir)))


def state_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each place's prevalence and drivers over its years in the mart."""
    return mart.place_averages(_build_compact_mart(FeedStudy(spark, data_dir)))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten places in the mart with the highest mean prevalence."""
    return mart.top_places(_build_compact_mart(FeedStudy(spark, data_dir)))


def top_states_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full correlation matrix of the four measures for the top ten places."""
    return correlation_matrix(top_states(spark, data_dir), mart.MEASURES, square=True)


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all descriptive results and return each driver's correlation with prevalence."""
    return write_report(
        FeedStudy(spark, data_dir), output_dir or create_scratch_dir(spark)
    )


def facts_with_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each fact with the health access, income and education of its place and year."""
    study = FeedStudy(spark, data_dir)
    facts_df = study.facts("row_id").select(
        "row_id", "year", "state_name", *STRATUM, "data_value"
    )
    return facts.DriverLookup(study).attach(facts_df)


def fact_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's z-score, both overall and within its indicator and response."""
    return facts.z_scores(FeedStudy(spark, data_dir).facts("row_id"))


def stratum_gaps_by_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stratum's answers lie from those of people with any disability."""
    return facts.stratum_gaps(FeedStudy(spark, data_dir).facts())


def approx_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly distinct counts of places, indicators and rows using sketches."""
    return facts.estimate_distinct_counts(FeedStudy(spark, data_dir).facts("row_id"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prevalence quantiles by year and category using sketches."""
    return facts.value_quantiles(FeedStudy(spark, data_dir).prevalence_facts())


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric values in the disability source that are lost or truncated by casting."""
    return quality.count_cast_outcomes(read_feed(spark, data_dir, "disability_raw"))


def education_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of the education data requests by year."""
    return quality.summarize_fetches(read_feed(spark, data_dir, "education_payloads"))


def state_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per place name and source to find coverage gaps and spelling variants."""
    study = FeedStudy(spark, data_dir)
    return quality.check_place_names(
        study.facts(), study.education(), study.health_cells(), study.feed("state_list")
    )


def csv_header_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized header names of the delivered files, flagging collisions."""
    return quality.header_names(read_feed(spark, data_dir, "landed_files"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the delivered files from all of its values."""
    return quality.infer_column_types(read_feed(spark, data_dir, "landed_files"))
